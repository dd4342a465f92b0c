-- Each file's nearest capable candidates in the state of the declared customs port.
-- uses: capable_pairs
SELECT c.* EXCLUDE (bill_id), declared.state AS bill_port_state, actual.state AS port_state
FROM capable_pairs c
JOIN ports declared ON declared.code = c.port_custom
JOIN ports actual ON actual.code = c.port_code AND actual.state = declared.state
WHERE file IS NOT NULL AND time_diff IS NOT NULL
QUALIFY rank() OVER (PARTITION BY file ORDER BY abs(time_diff)) = 1
