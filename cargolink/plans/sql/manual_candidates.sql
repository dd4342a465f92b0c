-- Bills whose ship never departs, with the manual departures of their file.
-- uses: numbered_classes, loading_departures
SELECT b.* EXCLUDE (cd_report, cmdty), o.poi AS poi_depart, o.event_time AS date_depart,
    s.port AS port_code, p.port_name, s.lo_country_code, s.lo_city_code,
    0::DECIMAL(5, 2) AS draught_arrive, 0::DECIMAL(5, 2) AS draught_depart,
    b.cd_report, b.cmdty, s.cmdty AS poi_cmdty
FROM (FROM numbered_classes ANTI JOIN loading_departures USING (imo)) b
LEFT JOIN (FROM overrides WHERE kind = 'departure') o ON o.file = b.file
LEFT JOIN sites s ON s.poi = o.poi
LEFT JOIN ports p ON p.code = s.port
