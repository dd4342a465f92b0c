-- The cascade over only the calls at which the draught rose.
WITH rising_calls AS (FROM port_calls WHERE draught_depart > draught_arrive)
FROM (WITH port_calls AS (FROM rising_calls) FROM ({{match_cascade}}))
