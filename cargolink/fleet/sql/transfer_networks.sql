-- Each ship with the least ship that it is connected to, searching from every local minimum.
-- uses: ship_meetings
WITH RECURSIVE links AS (SELECT DISTINCT vessel, partner FROM ship_meetings),
reach(origin, vessel) AS (
    SELECT vessel, vessel FROM links GROUP BY vessel HAVING vessel < min(partner)
    UNION
    SELECT origin, partner FROM reach JOIN links USING (vessel) WHERE partner > origin
)
SELECT vessel, network, count(*) OVER (PARTITION BY network) AS network_size, partners
FROM (SELECT vessel, min(origin) AS network FROM reach GROUP BY vessel)
JOIN (SELECT vessel, count(*) AS partners FROM links GROUP BY vessel) USING (vessel)
