-- Wanted city matches of files that no tier accepts, beside the nearest departure anywhere.
-- uses: nearest_by_city, nearest_anywhere, match_cascade
SELECT c.*, other.time_diff AS new_time_diff, other.poi_depart AS new_matched_poi,
    if(other.time_diff BETWEEN -7 AND 7, 'Smaller Diff', NULL) AS notes
FROM (FROM nearest_by_city ANTI JOIN match_cascade USING (file)) c
JOIN nearest_anywhere other USING (file)
WHERE c.cmdty IN ('D', 'F', 'G')
