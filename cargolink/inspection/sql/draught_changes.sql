SELECT vessel, poi, date_arrive, abs(draught_depart - draught_arrive)::DECIMAL(6, 1) AS metres
FROM port_calls
