-- Every shipment on every day that starts while it is at sea.
-- uses: shipment_routes
SELECT midnight::DATE AS sea_day, cmdty, count(*) AS shipments, count(DISTINCT imo) AS ships,
    sum(bbls)::BIGINT AS bbls
FROM (
    SELECT *, unnest(range(date_depart::DATE::TIMESTAMP, date_arrive, to_days(1))) AS midnight
    FROM shipment_routes
)
WHERE midnight >= date_depart
GROUP BY ALL
