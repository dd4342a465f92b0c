SELECT file, update_time::DATE AS entry_day, bbls::BIGINT AS bbls FROM raw_bills
