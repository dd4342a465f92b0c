-- Calls of a ship at a site, merged wherever they are at most an hour apart.
-- uses: clean_port_calls
WITH calls AS (
    SELECT vessel, poi, date_arrive, date_depart
    FROM clean_port_calls
    WHERE vessel IS NOT NULL AND poi IS NOT NULL AND date_arrive <= date_depart
),
openings AS (
    SELECT DISTINCT vessel, poi, date_arrive AS opened
    FROM calls c
    ANTI JOIN calls earlier
        ON earlier.vessel = c.vessel AND earlier.poi = c.poi AND earlier.date_arrive < c.date_arrive
        AND c.date_arrive <= earlier.date_depart + to_hours(1)
)
SELECT c.vessel, c.poi, opened AS date_arrive, max(date_depart) AS date_depart, count(*) AS calls
FROM calls c
ASOF JOIN openings o ON o.vessel = c.vessel AND o.poi = c.poi AND c.date_arrive >= o.opened
GROUP BY c.vessel, c.poi, opened
