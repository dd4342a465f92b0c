-- Each file's nearest capable candidates at the declared customs port.
-- uses: capable_pairs
SELECT * EXCLUDE (bill_id)
FROM capable_pairs
WHERE port_code = port_custom AND file IS NOT NULL AND time_diff IS NOT NULL
QUALIFY rank() OVER (PARTITION BY file ORDER BY abs(time_diff)) = 1
