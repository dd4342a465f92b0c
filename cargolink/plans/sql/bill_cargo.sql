-- Grade and quantities of each raw bill. The quotient is rounded in whole millionths.
-- uses: numbered_bills, grade_dictionary
SELECT bill_id, file, coalesce(code, '') AS grade,
    round(coalesce(barrels, tonnes * t_to_b, 0))::BIGINT AS bbls,
    coalesce(
        tonnes,
        (sign(n) * sign(d) * ((2000000 * abs(n) + abs(d)) // (2 * abs(d))))::DECIMAL(30, 0)
            * 0.000001,
        0
    )::DECIMAL(18, 6) AS weight_mt
FROM (
    SELECT b.bill_id, b.file, g.code, g.t_to_b,
        b.bbls::DECIMAL(24, 6) AS barrels, b.weight_mt::DECIMAL(24, 6) AS tonnes,
        (barrels * 1000000)::HUGEINT AS n,
        nullif((g.t_to_b::DECIMAL(24, 6) * 1000000)::HUGEINT, 0) AS d
    FROM numbered_bills b
    LEFT JOIN grade_dictionary g ON upper(trim(g.spelling, ' ')) = upper(trim(b.grade, ' '))
)
