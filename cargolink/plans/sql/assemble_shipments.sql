-- Every bill with the departures and arrivals of its ship and file.
-- uses: normalize_bills, override_departure, override_arrival
SELECT DISTINCT b.*, poi_depart, date_depart, poi_arrive, date_arrive,
    TIMESTAMP '2025-01-01' AS update_time_arr
FROM normalize_bills b
LEFT JOIN override_departure USING (imo, file)
LEFT JOIN override_arrival USING (imo, file)
