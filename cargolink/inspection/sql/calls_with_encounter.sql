SELECT port_calls.*
FROM port_calls
SEMI JOIN encounters ON vessel1 = vessel
    AND date_start BETWEEN date_arrive - to_hours(1) AND date_depart + to_hours(1)
