-- The departures of each bill's file, manual values first.
-- uses: normalize_bills, last_departure
SELECT DISTINCT b.imo, file, b.grade,
    ifnull(manual.poi, tracked.poi_depart) AS poi_depart,
    ifnull(manual.event_time, tracked.date_depart) AS date_depart
FROM normalize_bills b
JOIN last_departure tracked USING (file)
LEFT JOIN (FROM overrides WHERE kind = 'departure') manual USING (file)
