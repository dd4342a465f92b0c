-- uses: gas_carriers
FROM port_calls WHERE vessel IN (FROM gas_carriers)
