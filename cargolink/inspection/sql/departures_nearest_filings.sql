-- uses: loading_departures
SELECT imo, filing_date, poi_depart, date_depart,
    (sign(micros) * ((abs(micros) + 4320000) // 8640000) * 0.0001)::DECIMAL(12, 4) AS time_diff
FROM (
    SELECT *, epoch_us(date_depart) - epoch_us(filing_date) AS micros
    FROM filings
    JOIN loading_departures USING (imo)
)
WHERE micros IS NOT NULL
QUALIFY rank() OVER (PARTITION BY imo, filing_date ORDER BY abs(time_diff)) = 1
