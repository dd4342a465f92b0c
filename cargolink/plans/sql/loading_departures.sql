-- Calls at home terminals at which the draught did not fall.
-- uses: located_calls
SELECT imo, vessel, poi AS poi_depart, date_depart, port AS port_code, port_name, lo_city_code,
    lo_country_code, draught_arrive, draught_depart,
    draught_depart > draught_arrive AS draught_rose
FROM located_calls
WHERE country = 'UNITED STATES' AND site_type <> 'Lightering Zone' AND cmdty <> ''
  AND draught_depart >= draught_arrive
