-- Close port matches of files without any city match.
-- uses: nearest_by_city, nearest_by_port
SELECT DISTINCT file, imo, bill_date, cmdty, ld_city_decl, port_custom, poi_depart, lo_city_code,
    date_depart, time_diff
FROM nearest_by_port
ANTI JOIN nearest_by_city USING (file)
WHERE cmdty IN ('D', 'F', 'G') AND time_diff BETWEEN -14 AND 14
