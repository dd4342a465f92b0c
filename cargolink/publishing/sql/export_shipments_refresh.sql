-- The earlier shipments after a run on the full inputs.
-- uses: export_shipments_backdated, assemble_shipments
WITH published AS (FROM export_shipments_backdated), fresh AS (FROM assemble_shipments)
FROM ({{merged_rows}})
