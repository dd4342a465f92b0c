-- Volumes by month, class and country of arrival, with subtotals.
-- uses: shipment_routes
SELECT (3 - grouping(bill_month) - grouping(cmdty) - grouping(arrive_country))::INT AS key_count,
    bill_month, cmdty, arrive_country, count(*) AS shipments, count(DISTINCT imo) AS ships,
    sum(bbls)::BIGINT AS bbls, sum(weight_mt)::DECIMAL(28, 6) AS weight_mt
FROM (SELECT *, date_trunc('month', bill_date)::DATE AS bill_month FROM shipment_routes)
GROUP BY ROLLUP (bill_month, cmdty, arrive_country)
HAVING count(*) > 0
