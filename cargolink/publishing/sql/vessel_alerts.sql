-- The raw bills of the delta rows that have no ship.
-- uses: changed_shipments
SELECT file, r.vessel, r.flag, r.grade, r.port, r.update_time
FROM raw_bills r
JOIN (SELECT file FROM changed_shipments WHERE imo IS NULL) USING (file)
