-- Pairs of a gas carrier and a site that is known to handle no gas.
-- uses: gas_carriers
SELECT DISTINCT vessel, poi
FROM port_calls
SEMI JOIN gas_carriers USING (vessel)
WHERE (poi IN (SELECT poi FROM site_commodities WHERE cmdty = 'P')) IS FALSE
