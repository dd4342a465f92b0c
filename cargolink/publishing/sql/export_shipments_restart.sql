-- The stored files after the earlier run and the full one.
-- uses: earlier_snapshot, assemble_shipments
WITH earlier AS (FROM earlier_snapshot), fresh AS (FROM assemble_shipments)
FROM ({{files_after_two_runs}})
