-- The latest departure less than four days from any bill date of a ship, file and grade.
-- uses: normalize_bills, loading_departures
SELECT DISTINCT b.imo, b.file, b.grade, d.poi_depart, d.date_depart
FROM normalize_bills b
LEFT JOIN loading_departures d
    ON d.imo = b.imo AND abs(epoch_us(d.date_depart) - epoch_us(b.bill_date)) < 4 * 86400000000
QUALIFY rank() OVER (PARTITION BY b.imo, b.file, b.grade ORDER BY d.date_depart DESC NULLS LAST) = 1
