-- Texts on bills that their lookup doesn't know.
-- uses: typed_texts, known_spellings, current_ship_names
SELECT field_name, spelling, count(*) AS bills, count(DISTINCT file) AS file_count,
    max(update_time) AS last_update
FROM typed_texts
ANTI JOIN (
    SELECT if(kind IN ('product', 'crude'), 'grade', kind) AS lookup_name, spelling
    FROM known_spellings
    UNION ALL
    SELECT 'ship', ship_name FROM current_ship_names
) USING (lookup_name, spelling)
WHERE spelling <> ''
GROUP BY ALL
