-- uses: loading_departures, foreign_arrivals
SELECT d.imo, poi_depart, date_depart, tied.poi_arrive, tied.date_arrive
FROM loading_departures d
ASOF LEFT JOIN foreign_arrivals a ON a.imo = d.imo AND d.date_depart < a.date_arrive
LEFT JOIN foreign_arrivals tied ON tied.imo = a.imo AND tied.date_arrive = a.date_arrive
