-- For each band, the bills with no, one and several departures in it.
-- uses: normalize_bills, loading_departures
WITH bands AS (SELECT unnest([1, 2, 4, 7, 14, 30]) AS band_days),
found AS (
    SELECT band_days, (
        SELECT count(DISTINCT (poi_depart, date_depart))
        FROM loading_departures d
        WHERE d.imo = b.imo
          AND abs(epoch_us(date_depart) - epoch_us(bill_date)) < band_days * 86400000000
    ) AS departures
    FROM bands, (SELECT DISTINCT imo, file, bill_date FROM normalize_bills) b
    WHERE imo IS NOT NULL AND file IS NOT NULL AND bill_date IS NOT NULL
)
SELECT band_days, count(*) FILTER (departures = 0) AS no_departure,
    count(*) FILTER (departures = 1) AS one_departure,
    count(*) FILTER (departures > 1) AS several_departures
FROM bands
LEFT JOIN found USING (band_days)
GROUP BY band_days
