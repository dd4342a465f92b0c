-- The shipments after a first run.
-- uses: assemble_shipments
WITH offered AS (FROM assemble_shipments) FROM ({{accepted_rows}})
