FROM tankers WHERE ship_type IS DISTINCT FROM 'Inland tanker'
