-- The current names nearest to each unknown one, from all pairs. DuckDB's levenshtein counts bytes,
-- so both names are first rewritten with one ASCII character for each of their code points.
-- uses: typed_texts, current_ship_names
SELECT typed_name, ship_name, imo, edits, bills
FROM (
    SELECT *, typed_name || ship_name AS letters,
        array_to_string([chr(i::INT) FOR i IN range(1, 128)], '') AS ascii,
        levenshtein(
            translate(typed_name, letters, ascii), translate(ship_name, letters, ascii)
        )::INT AS edits
    FROM (
        SELECT spelling AS typed_name, count(*) AS bills
        FROM typed_texts
        ANTI JOIN current_ship_names ON ship_name = spelling
        WHERE field_name = 'vessel' AND spelling <> ''
        GROUP BY ALL
    )
    JOIN current_ship_names ON abs(length(typed_name) - length(ship_name)) <= 2
)
WHERE edits <= 2
QUALIFY edits = min(edits) OVER (PARTITION BY typed_name)
