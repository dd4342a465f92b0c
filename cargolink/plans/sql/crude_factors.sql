-- Barrels per tonne from API gravity.
SELECT code, api,
    round((api::DOUBLE + 131.5) / (141.5::DOUBLE * 0.999016 * 0.158987294928), 6)::DECIMAL(12, 6)
        AS t_to_b
FROM cargo_catalog
WHERE kind = 'crude'
