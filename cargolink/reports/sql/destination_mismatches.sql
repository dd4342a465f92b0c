-- Shipments by declared and actual country.
-- uses: shipment_routes
SELECT dis_country_decl, arrive_country, dis_country_decl <> arrive_country AS diverted,
    count(*) AS shipments, sum(bbls)::BIGINT AS bbls,
    count(*) / sum(count(*)) OVER (PARTITION BY dis_country_decl) AS declared_share
FROM shipment_routes
WHERE dis_country_decl <> '' AND arrive_country IS NOT NULL
GROUP BY dis_country_decl, arrive_country
