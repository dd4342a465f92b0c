-- The snapshot of the rows known before 1 October 2024.
WITH seen_bills AS (FROM raw_bills WHERE update_time < '2024-10-01'),
seen_calls AS (FROM port_calls WHERE date_arrive < '2024-10-01'),
seen_encounters AS (FROM encounters WHERE date_start < '2024-10-01'),
seen_filings AS (FROM filings WHERE filing_date < '2024-10-01')
SELECT * REPLACE (TIMESTAMP '2024-10-01' AS update_time_arr)
FROM (
    WITH raw_bills AS (FROM seen_bills), port_calls AS (FROM seen_calls),
        encounters AS (FROM seen_encounters), filings AS (FROM seen_filings)
    FROM ({{assemble_shipments}})
)
