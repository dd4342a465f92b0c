-- The rows of a table `offered` that go into quarantine.
SELECT *
FROM offered
WHERE file IS NOT NULL AND imo IS NOT NULL AND bill_date
    NOT BETWEEN update_time_arr::DATE - to_years(5) AND update_time_arr::DATE + to_years(5)
