-- The full shipments after a run, a day later, on the earlier inputs.
-- uses: export_shipments_run, earlier_snapshot
WITH published AS (FROM export_shipments_run),
fresh AS (SELECT * REPLACE (TIMESTAMP '2025-01-02' AS update_time_arr) FROM earlier_snapshot)
FROM ({{merged_rows}})
