-- Departures with a rise in draught and no bill of the ship less than four days away.
-- uses: normalize_bills, loading_departures
SELECT d.imo, poi_depart, date_depart, max(draught_depart - draught_arrive) AS draught_rise
FROM loading_departures d
ANTI JOIN normalize_bills b
    ON b.imo = d.imo AND abs(epoch_us(date_depart) - epoch_us(bill_date)) < 4 * 86400000000
WHERE draught_rose AND d.imo IS NOT NULL AND date_depart IS NOT NULL
GROUP BY ALL
