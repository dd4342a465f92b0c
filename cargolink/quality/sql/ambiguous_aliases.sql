-- Spellings with several meanings, and the raw bills that use them.
-- uses: typed_texts, known_spellings, grade_dictionary
SELECT lookup_name, spelling, meanings, count(DISTINCT bill_id) AS bills
FROM (
    SELECT 'grade', upper(trim(spelling, ' ')), count(DISTINCT (code, t_to_b))
    FROM grade_dictionary GROUP BY 2
    UNION ALL
    SELECT kind, spelling, count(DISTINCT [code])
    FROM known_spellings WHERE kind = 'company' GROUP BY ALL
    UNION ALL
    SELECT kind, spelling, count(DISTINCT (port_code, lo_city_code, lo_country_code))
    FROM known_spellings WHERE kind = 'port' GROUP BY ALL
) AS lookups(lookup_name, spelling, meanings)
LEFT JOIN typed_texts USING (lookup_name, spelling)
WHERE spelling IS NOT NULL AND meanings > 1
GROUP BY ALL
