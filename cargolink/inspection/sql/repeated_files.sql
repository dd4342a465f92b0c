FROM (SELECT file, count(*) AS row_count FROM raw_bills GROUP BY ALL)
WHERE file IS NOT NULL AND row_count >= 2
