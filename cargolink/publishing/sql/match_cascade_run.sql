-- What the cascade and its report hold for each file of a refined product.
-- uses: classify_commodity, match_cascade, unmatched_report
SELECT file,
    CASE WHEN count(tier) = 0 THEN 'no_city_match'
        WHEN bool_and(tier = 'unmatched') THEN 'too_far' ELSE 'matched' END AS outcome,
    count(*) FILTER (tier = 'city') AS city_rows,
    count(*) FILTER (tier = 'port') AS port_rows,
    count(*) FILTER (tier = 'state') AS state_rows,
    count(*) FILTER (tier = 'unmatched') AS unmatched_rows,
    min(abs(time_diff)) AS best_gap
FROM (SELECT DISTINCT file FROM classify_commodity WHERE cmdty IN ('D', 'F', 'G') AND file NOTNULL)
LEFT JOIN (
    SELECT file, tier, time_diff FROM match_cascade
    UNION ALL SELECT file, 'unmatched', time_diff FROM unmatched_report
) USING (file)
GROUP BY file
