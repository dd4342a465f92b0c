-- The earlier shipments that the full snapshot no longer holds.
-- uses: export_shipments_backdated, retained_shipments
FROM export_shipments_backdated ANTI JOIN retained_shipments USING (file)
