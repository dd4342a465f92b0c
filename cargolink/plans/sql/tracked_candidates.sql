-- Every bill with every departure of its ship.
-- uses: numbered_classes, loading_departures
SELECT b.* EXCLUDE (cd_report, cmdty), poi_depart, date_depart, port_code, port_name,
    lo_country_code, lo_city_code, draught_arrive, draught_depart, b.cd_report, b.cmdty
FROM numbered_classes b
JOIN loading_departures USING (imo)
