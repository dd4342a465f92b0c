-- uses: loading_departures
SELECT f.imo, filing_date, poi_depart, date_depart
FROM filings f
LEFT JOIN loading_departures d
    ON d.imo = f.imo AND abs(epoch_us(date_depart) - epoch_us(filing_date)) < 4 * 86400000000
QUALIFY rank() OVER (PARTITION BY f.imo, filing_date ORDER BY date_depart DESC) = 1
