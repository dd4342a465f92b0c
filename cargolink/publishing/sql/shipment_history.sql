-- Each row stored after any of three runs, and the first later run after which it was gone.
-- uses: export_shipments_backdated, export_shipments_refresh, assemble_shipments
WITH published AS (FROM export_shipments_refresh),
fresh AS (SELECT * REPLACE (TIMESTAMP '2025-01-02' AS update_time_arr) FROM assemble_shipments),
stored AS (
    SELECT *, 1 AS run FROM export_shipments_backdated
    UNION ALL SELECT *, 2 FROM export_shipments_refresh
    UNION ALL SELECT *, 3 FROM ({{merged_rows}})
)
SELECT * EXCLUDE (run), [TIMESTAMP '2025-01-01', TIMESTAMP '2025-01-02'][max(run)] AS retired_at
FROM stored
GROUP BY ALL
