-- Bills whose barrels are under 0.8 or over 1.25 times those that their tonnes imply.
-- uses: grade_dictionary
SELECT DISTINCT file, code, bbls, weight_mt, t_to_b,
    bbls::DOUBLE / (weight_mt::DOUBLE * t_to_b) AS ratio
FROM raw_bills
JOIN grade_dictionary ON upper(trim(spelling, ' ')) = upper(trim(grade, ' '))
WHERE bbls > 0 AND weight_mt > 0 AND t_to_b > 0
  AND bbls NOT BETWEEN weight_mt::DECIMAL(20, 6) * t_to_b * 0.8
                   AND weight_mt::DECIMAL(20, 6) * t_to_b * 1.25
