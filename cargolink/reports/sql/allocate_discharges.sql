-- Each shipment's barrels by the falls in draught between its arrival and the next loading.
-- uses: export_shipments_run, located_calls, loading_departures
WITH discharges AS (
    SELECT imo AS ship, poi AS poi_discharge, date_arrive AS date_discharge,
        max(draught_arrive - draught_depart)::DECIMAL(6, 2) AS draught_fall
    FROM located_calls
    SEMI JOIN site_commodities USING (poi)
    WHERE country <> 'UNITED STATES' AND draught_arrive > draught_depart
    GROUP BY ALL
),
limited AS (
    SELECT *, (
        SELECT coalesce(min(d.date_depart), 'infinity') FROM loading_departures d
        WHERE d.imo = s.imo AND d.date_depart > s.date_arrive
    ) AS reloaded
    FROM export_shipments_run s
)
SELECT file, imo, poi_discharge, date_discharge, draught_fall,
    coalesce(draught_fall / sum(draught_fall) OVER (PARTITION BY file), 1) AS cargo_share,
    bbls * cargo_share AS allocated_bbls
FROM limited
LEFT JOIN discharges ON ship = imo AND date_discharge >= date_arrive AND date_discharge < reloaded
