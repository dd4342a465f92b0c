-- The shippers ranked tenth or better by barrels in each year and class.
-- uses: shipment_routes
SELECT *, rank() OVER (market ORDER BY bbls DESC)::INT AS shipper_rank,
    bbls / nullif(sum(bbls) OVER market, 0) AS market_share
FROM (
    SELECT year(bill_date)::INT AS bill_year, cmdty, shipper, count(*) AS shipments,
        sum(bbls)::BIGINT AS bbls
    FROM shipment_routes
    WHERE cmdty IS NOT NULL AND shipper <> ''
    GROUP BY ALL
)
WINDOW market AS (PARTITION BY bill_year, cmdty)
QUALIFY shipper_rank <= 10
