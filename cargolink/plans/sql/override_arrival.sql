-- The arrivals of each bill's file, manual values first.
-- uses: normalize_bills, first_arrival, foreign_arrivals
SELECT DISTINCT b.imo, b.file,
    ifnull(manual.poi, tracked.poi_arrive) AS poi_arrive,
    ifnull(manual.event_time, tracked.date_arrive) AS date_arrive
FROM normalize_bills b
LEFT JOIN (FROM first_arrival JOIN foreign_arrivals USING (imo, date_arrive)) tracked USING (file)
LEFT JOIN (FROM overrides WHERE kind = 'arrival') manual USING (file)
