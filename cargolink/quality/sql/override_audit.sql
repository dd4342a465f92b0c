-- Each manual departure set against the tracked ones of its file.
-- uses: last_departure
SELECT o.file, poi, event_time,
    CASE WHEN count(t.file) = 0 THEN 'no_bill'
         WHEN poi IS NULL AND event_time IS NULL THEN 'empty'
         WHEN count(date_depart) = 0 THEN 'fills_gap'
         WHEN bool_or(
             (poi IS NULL OR poi = poi_depart)
             AND (event_time IS NULL OR abs(epoch_us(event_time) - epoch_us(date_depart)) <= 3600e6)
         ) THEN 'confirms'
         ELSE 'changes' END AS verdict
FROM overrides o
LEFT JOIN last_departure t ON t.file = o.file
WHERE kind = 'departure'
GROUP BY o.file, poi, event_time
