-- Every pairing of a bill's manual and filed ship numbers; the manual one wins.
-- uses: current_ship_names
SELECT DISTINCT b.file, b.vessel, coalesce(manual.imo, filed.imo) AS imo,
    CASE WHEN manual.imo IS NOT NULL THEN 'manual'
         WHEN filed.imo IS NOT NULL THEN 'filing'
         ELSE 'none' END AS resolved_by
FROM raw_bills b
LEFT JOIN current_ship_names filed ON filed.ship_name = upper(trim(b.vessel, ' '))
LEFT JOIN (FROM overrides WHERE kind = 'imo') manual ON manual.file = b.file
