SELECT vessel, imo, ship_type, status FROM vessels LEFT JOIN tankers USING (imo)
