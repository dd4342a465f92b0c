-- Files with several identified rows, and the columns that hold several values among them.
-- uses: assemble_shipments
SELECT file, max(row_count) AS row_count, string_agg(name, ',' ORDER BY name) AS differing
FROM (
    SELECT file, name, count(*) AS row_count
    FROM (
        UNPIVOT (
            SELECT file, [COLUMNS(* EXCLUDE (file))::VARCHAR]
            FROM assemble_shipments
            WHERE file IS NOT NULL AND imo IS NOT NULL
        ) ON COLUMNS(* EXCLUDE (file))
    )
    GROUP BY file, name
    HAVING count(DISTINCT value) > 1
)
GROUP BY file
