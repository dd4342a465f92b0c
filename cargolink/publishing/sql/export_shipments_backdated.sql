-- The shipments after a first run on the earlier inputs.
-- uses: earlier_snapshot
WITH offered AS (FROM earlier_snapshot) FROM ({{accepted_rows}})
