-- Bills with report class and commodity class; a grade not known to be crude or not is left out.
-- uses: normalize_bills
WITH flagged AS (
    SELECT *, grade IN (SELECT code FROM cargo_catalog WHERE kind = 'crude') AS is_crude
    FROM normalize_bills
),
reported AS (
    SELECT b.*, if(b.is_crude, 'CRUDE', p.cd_report) AS cd_report
    FROM flagged b
    LEFT JOIN (FROM cargo_catalog WHERE kind = 'product') p
        ON p.code = if(b.is_crude, NULL, b.grade)
    WHERE b.is_crude IS NOT NULL
)
SELECT imo, bill_date, grade, description, ld_city_decl, ld_country_decl, port_custom,
    dis_city_decl, dis_country_decl, weight_mt, file, b.cd_report, r.cmdty
FROM reported b
LEFT JOIN (FROM cargo_catalog WHERE kind = 'report') r ON r.code = b.cd_report
