-- Sailing times of the distinct voyages between each two ports.
-- uses: shipment_routes
SELECT load_port, arrive_port, count(*) AS voyages, avg(transit_days) AS mean_days,
    quantile_cont(transit_days, 0.5) AS median_days, quantile_cont(transit_days, 0.9) AS p90_days
FROM (
    SELECT DISTINCT load_port, arrive_port, imo, date_depart, date_arrive, transit_days
    FROM shipment_routes
    WHERE load_port IS NOT NULL AND arrive_port IS NOT NULL AND transit_days > 0
)
GROUP BY ALL
