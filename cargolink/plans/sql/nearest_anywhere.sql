-- Each file's nearest candidates, whatever their place or commodity.
-- uses: timed_candidates
SELECT c.* EXCLUDE (bill_id, tracked) REPLACE (if(tracked, s.cmdty, c.poi_cmdty) AS poi_cmdty)
FROM timed_candidates c
LEFT JOIN sites s ON s.poi = if(c.tracked, c.poi_depart, NULL)
WHERE file IS NOT NULL AND time_diff IS NOT NULL
QUALIFY rank() OVER (PARTITION BY file ORDER BY abs(time_diff)) = 1
