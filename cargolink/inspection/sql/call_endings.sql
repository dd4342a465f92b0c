SELECT vessel, poi, 'departure' AS kind, date_depart AS event_time, draught_depart AS draught
FROM port_calls
