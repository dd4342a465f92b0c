FROM tankers WHERE contains(lower(ship_type), 'lpg')
