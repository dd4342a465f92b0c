-- How the refreshed shipments differ from the earlier ones.
-- uses: export_shipments_backdated, export_shipments_refresh
WITH sides AS (
    SELECT -1 AS side, * EXCLUDE (update_time_arr) FROM export_shipments_backdated
    UNION ALL
    SELECT 1, * EXCLUDE (update_time_arr) FROM export_shipments_refresh
),
differences AS (
    SELECT file, name
    FROM (
        UNPIVOT (SELECT file, [COLUMNS(* EXCLUDE (file, side))::VARCHAR] FROM sides)
        ON COLUMNS(* EXCLUDE (file))
    )
    GROUP BY file, name
    HAVING count(DISTINCT value) > 1
)
SELECT file, CASE side WHEN 1 THEN 'insert' WHEN -1 THEN 'delete' ELSE 'update' END AS change_kind,
    changed_columns, bbls_change
FROM (
    SELECT file, sum(side) AS side, sum(side * bbls)::BIGINT AS bbls_change FROM sides GROUP BY file
)
LEFT JOIN (
    SELECT file, string_agg(name, ',' ORDER BY name) AS changed_columns
    FROM differences
    GROUP BY file
) USING (file)
WHERE side <> 0 OR changed_columns IS NOT NULL
