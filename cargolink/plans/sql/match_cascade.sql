-- Matches of distillate, fuel oil and gasoline by city, else by port, else by state.
-- uses: nearest_by_city, nearest_by_port, nearest_by_state
WITH wanted AS (FROM nearest_by_city WHERE cmdty IN ('D', 'F', 'G')),
far AS (SELECT file FROM wanted WHERE time_diff NOT BETWEEN -14 AND 14),
at_port AS (
    FROM nearest_by_port
    SEMI JOIN far USING (file)
    WHERE cmdty IN ('D', 'F', 'G') AND time_diff BETWEEN -14 AND 14
)
SELECT *, 'city' AS tier FROM wanted WHERE time_diff BETWEEN -14 AND 14
UNION ALL
SELECT *, 'port' FROM at_port
UNION ALL
SELECT s.* EXCLUDE (bill_port_state, port_state), 'state'
FROM nearest_by_state s
JOIN far USING (file)
ANTI JOIN at_port USING (file)
WHERE s.time_diff BETWEEN -7 AND 7
