-- The quarantine after the earlier run and the full one.
-- uses: earlier_snapshot, changed_shipments
WITH offered AS (FROM earlier_snapshot UNION ALL FROM changed_shipments) FROM ({{misdated_rows}})
