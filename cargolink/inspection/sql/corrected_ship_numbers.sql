-- uses: current_ship_names
SELECT file, filed.imo AS filed_imo, ifnull(manual.imo, filed.imo) AS imo
FROM raw_bills
LEFT JOIN current_ship_names filed ON ship_name = upper(trim(vessel, ' '))
LEFT JOIN (SELECT DISTINCT file, imo FROM overrides WHERE kind = 'imo') manual USING (file)
