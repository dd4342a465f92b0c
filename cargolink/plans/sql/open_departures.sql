-- The candidates of one bill from each pool.
-- uses: pooled_bills, timed_candidates
SELECT if(tracked, imo, NULL) AS imo, if(tracked, NULL, file) AS file,
    poi_depart, date_depart, port_code, port_name, c.lo_country_code, c.lo_city_code,
    draught_arrive, draught_depart, if(tracked, s.cmdty, c.poi_cmdty) AS poi_cmdty
FROM (SELECT pool, min(bill_id) AS bill_id FROM pooled_bills GROUP BY pool)
JOIN timed_candidates c USING (bill_id)
LEFT JOIN sites s ON s.poi = if(c.tracked, c.poi_depart, NULL)
