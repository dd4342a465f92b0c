-- What becomes of each raw file in a first run.
-- uses: assemble_shipments
SELECT r.file,
    CASE WHEN r.file IS NULL THEN 'no_file'
         WHEN identified = 0 THEN 'no_imo'
         WHEN identified > 1 THEN 'several_rows'
         WHEN bill_date IS NULL THEN 'no_date'
         WHEN bill_date NOT BETWEEN '2020-01-01' AND '2030-01-01' THEN 'bad_date'
         ELSE 'published' END AS outcome,
    raw_rows, snapshot_rows
FROM (SELECT file, count(*) AS raw_rows FROM raw_bills GROUP BY file) r
JOIN (
    SELECT file, count(*) AS snapshot_rows, count(imo) AS identified,
        min(bill_date) FILTER (imo IS NOT NULL) AS bill_date
    FROM assemble_shipments
    GROUP BY file
) s ON s.file IS NOT DISTINCT FROM r.file
