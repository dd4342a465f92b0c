-- Raw calls without those of misplaced gas carriers.
-- uses: misplaced_gas_carriers
SELECT c.*
FROM port_calls c
ANTI JOIN misplaced_gas_carriers m ON m.vessel = c.vessel AND m.poi IS NOT DISTINCT FROM c.poi
