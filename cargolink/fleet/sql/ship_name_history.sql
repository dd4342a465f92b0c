-- Runs of successive filing days under one name.
-- uses: named_filings
WITH days AS (
    SELECT imo, filing_date, min(ship_name) AS ship_name
    FROM named_filings
    WHERE imo IS NOT NULL AND filing_date IS NOT NULL AND ship_name <> ''
    GROUP BY ALL
)
SELECT imo, ship_name, min(filing_date) AS valid_from,
    lead(valid_from) OVER (PARTITION BY imo ORDER BY valid_from) AS valid_to,
    count(*) AS filing_days
FROM (
    SELECT *, row_number() OVER (PARTITION BY imo ORDER BY filing_date)
        - row_number() OVER (PARTITION BY imo, ship_name ORDER BY filing_date) AS run
    FROM days
)
GROUP BY imo, ship_name, run
