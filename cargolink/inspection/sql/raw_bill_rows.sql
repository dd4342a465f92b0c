SELECT * FROM raw_bills
