-- The capable candidates of one bill from each pool and commodity.
-- uses: pooled_bills, capable_pairs
SELECT if(pool LIKE '% ship', imo, NULL) AS imo, if(pool LIKE '% file', file, NULL) AS file,
    poi_depart, date_depart, port_code, port_name, lo_country_code, lo_city_code,
    draught_arrive, draught_depart, cmdty, loadunl
FROM (SELECT pool, min(bill_id) AS bill_id FROM pooled_bills GROUP BY pool, cmdty)
JOIN capable_pairs USING (bill_id)
