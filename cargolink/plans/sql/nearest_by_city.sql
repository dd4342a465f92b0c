-- Capable candidates in the declared city, once per ship of the file whose least gap they equal.
-- uses: capable_pairs
WITH in_city AS (
    SELECT *, abs(time_diff) AS gap
    FROM capable_pairs
    WHERE lo_city_code = ld_city_decl AND lo_country_code = ld_country_decl
)
SELECT in_city.* EXCLUDE (bill_id, gap)
FROM in_city
JOIN (SELECT file, min(gap) AS gap FROM in_city GROUP BY file, imo) USING (file, gap)
