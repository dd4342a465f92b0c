-- Each link with the least IMO number that it is connected to, and the size of that group.
WITH RECURSIVE links AS (
    SELECT DISTINCT vessel, imo FROM vessels WHERE vessel IS NOT NULL AND imo IS NOT NULL
),
reach(imo, other) AS (
    SELECT imo, imo FROM links
    UNION
    SELECT reach.imo, onward.imo
    FROM reach
    JOIN links shared ON shared.imo = reach.other
    JOIN links onward ON onward.vessel = shared.vessel
)
SELECT vessel, imo, group_imo,
    count(DISTINCT vessel) OVER (PARTITION BY group_imo) AS group_vessels,
    count(DISTINCT imo) OVER (PARTITION BY group_imo) AS group_imos
FROM links
JOIN (SELECT imo, min(other) AS group_imo FROM reach GROUP BY imo) USING (imo)
