-- Encounters, unless exactly one of the two ships is known to be a gas carrier.
-- uses: gas_carriers
SELECT vessel1, vessel2, date_start
FROM encounters
WHERE ((vessel1 IN (FROM gas_carriers)) <> (vessel2 IN (FROM gas_carriers))) IS NOT TRUE
