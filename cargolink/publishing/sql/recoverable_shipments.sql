-- A first run on just the latest versions of the unpublished files that have several bills.
-- uses: normalize_bills, export_shipments_run
WITH latest_versions AS (
    SELECT raw_bills.*
    FROM raw_bills
    SEMI JOIN (SELECT file FROM normalize_bills GROUP BY file HAVING count(*) > 1) USING (file)
    ANTI JOIN export_shipments_run USING (file)
    QUALIFY rank() OVER (PARTITION BY file ORDER BY update_time DESC NULLS LAST) = 1
)
FROM (WITH raw_bills AS (FROM latest_versions) FROM ({{export_shipments_run}}))
