-- The earliest time at which each ship could hold cargo loaded in a month.
-- uses: loading_departures, ship_meetings
WITH RECURSIVE loaded AS (
    SELECT date_trunc('month', date_depart)::DATE AS cargo_month, vessel,
        min(date_depart) AS own_departure
    FROM loading_departures
    WHERE date_depart IS NOT NULL
    GROUP BY ALL
),
holding(cargo_month, vessel, since) AS (
    FROM loaded
    UNION
    SELECT cargo_month, partner, date_start
    FROM holding
    JOIN ship_meetings USING (vessel)
    WHERE date_trunc('month', date_start) = cargo_month AND date_start >= since
)
SELECT cargo_month, vessel, min(since) AS holds_from, own_departure
FROM holding
LEFT JOIN loaded USING (cargo_month, vessel)
GROUP BY ALL
