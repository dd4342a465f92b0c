-- For bills without a departure in the band, the day of the last departure before their entry.
-- uses: normalize_bills, loading_departures
SELECT file, imo, bill_date, update_time,
    (max(date_depart) FILTER (date_depart <= update_time))::DATE AS suggested_date
FROM normalize_bills
JOIN loading_departures USING (imo)
WHERE file IS NOT NULL
GROUP BY ALL
HAVING suggested_date IS NOT NULL
    AND count(*) FILTER (abs(epoch_us(date_depart) - epoch_us(bill_date)) < 4 * 86400000000) = 0
