-- The delta of the full snapshot against the earlier shipments.
-- uses: export_shipments_backdated, assemble_shipments
WITH published AS (FROM export_shipments_backdated), fresh AS (FROM assemble_shipments)
FROM ({{delta_rows}})
