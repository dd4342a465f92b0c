SELECT vessel, poi, date_arrive,
    CASE sign(draught_depart - draught_arrive) WHEN 1 THEN 'loading' WHEN -1 THEN 'discharge' END
        AS activity
FROM port_calls
