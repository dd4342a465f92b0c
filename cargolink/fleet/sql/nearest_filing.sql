-- Each departure with the filing days of its ship at the least rounded gap.
-- uses: loading_departures
SELECT imo, poi_depart, date_depart, filing_date,
    (sign(micros) * ((abs(micros) + 4320000) // 8640000) * 0.0001)::DECIMAL(12, 4) AS time_diff
FROM (
    SELECT DISTINCT imo, poi_depart, date_depart, filing_date,
        epoch_us(date_depart) - epoch_us(filing_date) AS micros
    FROM loading_departures
    LEFT JOIN (FROM filings WHERE filing_date IS NOT NULL) USING (imo)
    WHERE imo IS NOT NULL AND date_depart IS NOT NULL
)
QUALIFY rank() OVER (PARTITION BY imo, poi_depart, date_depart ORDER BY abs(time_diff)) = 1
