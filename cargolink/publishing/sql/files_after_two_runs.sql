-- The files in the three tables after a run on the snapshot `earlier` and one on `fresh`.
WITH published AS (WITH offered AS (FROM earlier) FROM ({{accepted_rows}})),
second_delta AS ({{delta_rows}}),
contents AS (
    SELECT 'shipments' AS table_name, file, update_time_arr FROM ({{merged_rows}})
    UNION ALL
    SELECT 'vessel_alerts', file, NULL
    FROM second_delta JOIN raw_bills USING (file) WHERE imo IS NULL
    UNION ALL
    SELECT 'quarantine', file, update_time_arr
    FROM (WITH offered AS (FROM earlier UNION ALL FROM second_delta) FROM ({{misdated_rows}}))
)
SELECT table_name, file, count(*) AS row_count,
    min(update_time_arr) AS first_run, max(update_time_arr) AS last_run
FROM contents
GROUP BY ALL
