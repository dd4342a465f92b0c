SELECT file, (sign(micros) * ((abs(micros) + 4320000) // 8640000) * 0.0001)::DECIMAL(12, 4) AS days
FROM (SELECT file, epoch_us(update_time) - epoch_us(bill_date) AS micros FROM raw_bills)
