SELECT vessel, min(date_arrive) AS date_arrive FROM port_calls GROUP BY ALL
