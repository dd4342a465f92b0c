-- Every combination of a raw bill's ship, parties and cargo.
-- uses: numbered_bills, resolve_vessels, bill_parties, bill_cargo
SELECT DISTINCT b.bill_date, v.imo, rtrim(c.grade, ' ') AS grade,
    rtrim(upper(b.grade), ' ') AS description, rtrim(p.shipper, ' ') AS shipper,
    rtrim(p.consignee, ' ') AS consignee, rtrim(p.notification, ' ') AS notification,
    rtrim(p.ld_city_decl, ' ') AS ld_city_decl, rtrim(p.ld_country_decl, ' ') AS ld_country_decl,
    p.port_custom, rtrim(p.dis_city_decl, ' ') AS dis_city_decl,
    rtrim(p.dis_country_decl, ' ') AS dis_country_decl, c.bbls, c.weight_mt, b.update_time, b.file
FROM numbered_bills b
JOIN bill_parties p USING (bill_id)
JOIN bill_cargo c USING (bill_id)
JOIN resolve_vessels v
    ON v.file IS NOT DISTINCT FROM b.file AND v.vessel IS NOT DISTINCT FROM b.vessel
