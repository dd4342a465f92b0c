-- Distinct calls; one at a watched zone needs a meeting with a seagoing tanker.
-- uses: clean_encounters, watched_zones
SELECT DISTINCT vessel, poi, date_arrive, date_depart, draught_arrive, draught_depart
FROM port_calls c
WHERE CASE c.poi IN (FROM watched_zones)
    WHEN false THEN true
    WHEN true THEN EXISTS (
        SELECT *
        FROM clean_encounters e
        JOIN vessels partner ON partner.vessel = e.vessel2
        JOIN tankers t ON t.imo = partner.imo
        WHERE e.vessel1 = c.vessel
          AND e.date_start BETWEEN c.date_arrive - to_hours(1) AND c.date_depart + to_hours(1)
          AND coalesce(t.status = 'In Service', true)
          AND t.ship_type <> 'Inland tanker'
    )
END
