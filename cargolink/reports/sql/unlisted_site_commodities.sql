-- Published cargo by site and class, where the site isn't listed for that class.
-- uses: shipment_routes, export_shipments_run
SELECT poi, cmdty, voyage_end, count(*) AS shipments, count(DISTINCT imo) AS ships,
    sum(bbls)::BIGINT AS bbls
FROM (
    SELECT r.*, unnest([poi_depart, poi_arrive]) AS poi,
        unnest(['departure', 'arrival']) AS voyage_end
    FROM shipment_routes r
    JOIN export_shipments_run USING (file)
)
ANTI JOIN site_commodities USING (poi, cmdty)
WHERE poi IS NOT NULL AND cmdty IS NOT NULL
GROUP BY ALL
