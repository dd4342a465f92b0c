-- The snapshot with each row's rank, newest bills first.
-- uses: assemble_shipments
SELECT *, rank() OVER (ORDER BY bill_date DESC NULLS FIRST, file NULLS LAST) AS sort_position
FROM assemble_shipments
