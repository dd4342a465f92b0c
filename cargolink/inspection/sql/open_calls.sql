FROM port_calls WHERE date_depart IS NULL
