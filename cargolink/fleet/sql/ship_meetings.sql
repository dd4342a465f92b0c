-- The distinct meetings of two different ships, seen from each of them.
-- uses: clean_encounters
SELECT vessel1 AS vessel, vessel2 AS partner, date_start
FROM clean_encounters WHERE vessel1 <> vessel2
UNION
SELECT vessel2, vessel1, date_start FROM clean_encounters WHERE vessel1 <> vessel2
