SELECT vessel, date_arrive AS seen_at FROM port_calls
UNION ALL
SELECT unnest([vessel1, vessel2]), date_start FROM encounters
