-- Published cargo per departure, and the greatest rise in draught tracked for it.
-- uses: export_shipments_run, loading_departures
SELECT imo, poi_depart, date_depart, count(*) AS shipments,
    count(DISTINCT grade) FILTER (grade <> '') AS grades, sum(bbls)::BIGINT AS bbls,
    sum(weight_mt)::DECIMAL(28, 6) AS weight_mt, draught_rise
FROM export_shipments_run
LEFT JOIN (
    SELECT imo, poi_depart, date_depart, max(draught_depart - draught_arrive) AS draught_rise
    FROM loading_departures
    GROUP BY ALL
) USING (imo, poi_depart, date_depart)
WHERE poi_depart IS NOT NULL AND date_depart IS NOT NULL
GROUP BY ALL
