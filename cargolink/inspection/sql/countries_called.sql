SELECT imo, date_arrive, port_name, country
FROM port_calls
JOIN vessels USING (vessel)
JOIN sites USING (poi)
JOIN ports ON code = port
