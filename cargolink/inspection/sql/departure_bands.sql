SELECT file, bill_date, (bill_date - 4)::TIMESTAMP AS opens, (bill_date + 4)::TIMESTAMP AS closes
FROM raw_bills
