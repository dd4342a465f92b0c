-- The quotient is rounded half away from zero in whole millionths.
SELECT file,
    ((sign(n) * sign(d) * ((2000000 * abs(n) + abs(d)) // (2 * abs(d))))::DECIMAL(30, 0) * 0.000001)
        ::DECIMAL(25, 6) AS t_to_b
FROM (
    SELECT file, (bbls::DECIMAL(24, 6) * 1000000)::HUGEINT AS n,
        nullif((weight_mt::DECIMAL(24, 6) * 1000000)::HUGEINT, 0) AS d
    FROM raw_bills
)
