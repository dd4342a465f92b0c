-- Cargo spellings with code and factor; only a product's factor defaults to 0.
-- uses: crude_factors
SELECT DISTINCT a.spelling, a.code,
    if(a.kind = 'product', coalesce(f.t_to_b, 0), f.t_to_b)::DECIMAL(12, 6) AS t_to_b
FROM aliases a
LEFT JOIN (
    SELECT kind, code, t_to_b FROM cargo_catalog WHERE kind = 'product'
    UNION ALL
    SELECT 'crude', code, t_to_b FROM crude_factors
) f USING (kind, code)
WHERE a.kind IN ('product', 'crude')
