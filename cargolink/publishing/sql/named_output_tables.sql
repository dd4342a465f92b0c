-- Monthly totals of the three outputs after the earlier run and after the refresh.
-- uses: earlier_snapshot, export_shipments_backdated
-- uses: export_shipments_refresh, vessel_alerts, quarantine_dates
WITH offered AS (FROM earlier_snapshot),
stored (run_day, table_name, file, update_time, bbls) AS (
    SELECT '2024-10-01', 'shipments', file, update_time, bbls FROM export_shipments_backdated
    UNION ALL
    SELECT '2024-10-01', 'vessel_alerts', file, r.update_time, NULL
    FROM raw_bills r JOIN earlier_snapshot s USING (file)
    WHERE s.imo IS NULL AND r.update_time < '2024-10-01'
    UNION ALL SELECT '2024-10-01', 'quarantine', file, update_time, bbls FROM ({{misdated_rows}})
    UNION ALL SELECT '2025-01-01', 'shipments', file, update_time, bbls FROM export_shipments_refresh
    UNION ALL SELECT '2025-01-01', 'vessel_alerts', file, update_time, NULL FROM vessel_alerts
    UNION ALL SELECT '2025-01-01', 'quarantine', file, update_time, bbls FROM quarantine_dates
)
SELECT run_day::TIMESTAMP AS run_time, table_name,
    date_trunc('month', update_time)::DATE AS entry_month,
    count(*) AS row_count, count(DISTINCT file) AS file_count, sum(bbls)::BIGINT AS bbls
FROM stored
GROUP BY ALL
