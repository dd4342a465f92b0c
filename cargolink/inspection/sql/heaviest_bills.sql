SELECT file, weight_mt FROM raw_bills ORDER BY weight_mt DESC NULLS LAST, file NULLS LAST LIMIT 100
