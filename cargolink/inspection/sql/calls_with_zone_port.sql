SELECT vessel, poi, date_arrive, port
FROM port_calls
LEFT JOIN (FROM sites WHERE site_type = 'Lightering Zone') USING (poi)
