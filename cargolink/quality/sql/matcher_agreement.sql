-- Each file's set of departures by the date band against its set by the cascade.
-- uses: last_departure, match_cascade
SELECT file, ifnull(len(band), 0) AS band_matches, ifnull(len(cascaded), 0) AS cascade_matches,
    CASE WHEN cascaded IS NULL THEN 'band_only'
         WHEN band IS NULL THEN 'cascade_only'
         WHEN list_sort(band) = list_sort(cascaded) THEN 'same'
         WHEN list_has_any(band, cascaded) THEN 'overlap'
         ELSE 'different' END AS verdict
FROM (
    SELECT file, list(DISTINCT (poi_depart, date_depart)) AS band
    FROM last_departure
    WHERE file IS NOT NULL AND date_depart IS NOT NULL
    GROUP BY file
)
FULL JOIN (
    SELECT file, list(DISTINCT (poi_depart, date_depart)) AS cascaded
    FROM match_cascade
    GROUP BY file
) USING (file)
