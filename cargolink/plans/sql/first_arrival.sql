-- The ship's first foreign arrival after each departure; PC grades need an eligible site.
-- uses: override_departure, foreign_arrivals
SELECT DISTINCT imo, file, poi_depart, date_depart, (
    SELECT min(a.date_arrive)
    FROM foreign_arrivals a
    WHERE a.imo = d.imo AND a.date_arrive > d.date_depart
      AND (a.pc_eligible OR NOT starts_with(upper(d.grade), 'PC'))
) AS date_arrive
FROM override_departure d
