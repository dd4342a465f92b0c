-- The rows of a table `offered` that may be published, its audit time being the run time.
SELECT *
FROM offered
WHERE file IS NOT NULL AND imo IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY file) = 1 AND bill_date
    BETWEEN update_time_arr::DATE - to_years(5) AND update_time_arr::DATE + to_years(5)
