-- Published shipments with the least filled value of each lookup.
-- uses: export_shipments_run, classify_commodity
SELECT file, imo, bill_date, shipper, dis_country_decl, bbls, weight_mt, date_depart, date_arrive,
    load_port,
    (SELECT min(state) FROM ports WHERE code = load_port AND state <> '') AS load_state,
    (SELECT min(port) FROM sites WHERE poi = poi_arrive) AS arrive_port,
    (SELECT min(nullif(lo_country_code, '')) FROM sites WHERE poi = poi_arrive) AS arrive_country,
    (
        SELECT min(nullif(cmdty, ''))
        FROM classify_commodity c
        WHERE c.file = s.file AND c.imo = s.imo
    ) AS cmdty,
    (epoch_us(date_arrive) - epoch_us(date_depart)) / 86400e6 AS transit_days
FROM (
    SELECT *, (SELECT min(port) FROM sites WHERE poi = poi_depart) AS load_port
    FROM export_shipments_run
) s
