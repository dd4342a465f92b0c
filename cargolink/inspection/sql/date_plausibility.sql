SELECT file, bill_date, TIMESTAMP '2025-01-01' AS run_time,
    bill_date BETWEEN '2020-01-01' AND '2030-01-01' AS plausible
FROM raw_bills
