-- Each foreign stop with the departure before it and its number since then.
-- uses: loading_departures, foreign_arrivals
SELECT a.*, d.date_depart, CASE WHEN d.date_depart IS NOT NULL
    THEN dense_rank() OVER (PARTITION BY a.imo, d.date_depart ORDER BY date_arrive)
END AS stop_number
FROM (SELECT DISTINCT imo, poi_arrive, date_arrive FROM foreign_arrivals) a
ASOF LEFT JOIN loading_departures d ON d.imo = a.imo AND a.date_arrive > d.date_depart
WHERE a.imo IS NOT NULL AND date_arrive IS NOT NULL
