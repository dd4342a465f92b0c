-- The stored files after two full runs a day apart.
-- uses: assemble_shipments
WITH earlier AS (FROM assemble_shipments),
fresh AS (SELECT * REPLACE (TIMESTAMP '2025-01-02' AS update_time_arr) FROM assemble_shipments)
FROM ({{files_after_two_runs}})
