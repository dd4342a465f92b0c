FROM port_calls WHERE date_depart < date_arrive OR least(draught_arrive, draught_depart) <= 0
