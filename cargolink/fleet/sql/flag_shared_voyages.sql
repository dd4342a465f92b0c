-- Published voyages, and whether they begin or end with a clashing stay of their ship.
-- uses: export_shipments_run, clashing_stays
WITH doubtful AS (FROM clashing_stays JOIN vessels USING (vessel))
SELECT file, imo, poi_depart, date_depart, poi_arrive, date_arrive,
    (SELECT count(DISTINCT d.vessel) FROM doubtful d WHERE d.imo = s.imo) AS shared_ids,
    EXISTS (
        FROM doubtful d WHERE d.imo = s.imo AND d.poi = s.poi_depart AND d.date_depart = s.date_depart
    ) AS departure_in_doubt,
    EXISTS (
        FROM doubtful d WHERE d.imo = s.imo AND d.poi = s.poi_arrive AND d.date_arrive = s.date_arrive
    ) AS arrival_in_doubt
FROM export_shipments_run s
