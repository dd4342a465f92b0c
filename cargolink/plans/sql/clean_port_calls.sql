-- Corroborated calls without those of misplaced gas carriers.
-- uses: corroborate_lightering, misplaced_gas_carriers
SELECT c.*
FROM corroborate_lightering c
ANTI JOIN misplaced_gas_carriers m ON m.vessel = c.vessel AND m.poi IS NOT DISTINCT FROM c.poi
