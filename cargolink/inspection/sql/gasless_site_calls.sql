FROM port_calls WHERE poi NOT IN (SELECT poi FROM site_commodities WHERE cmdty = 'P')
