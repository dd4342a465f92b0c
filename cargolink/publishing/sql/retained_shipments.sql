-- The earlier shipments that the full snapshot still holds.
-- uses: export_shipments_backdated, assemble_shipments
WITH published AS (FROM export_shipments_backdated), fresh AS (FROM assemble_shipments)
FROM ({{retained_rows}})
