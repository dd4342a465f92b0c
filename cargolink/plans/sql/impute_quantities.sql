-- Grade and both quantities by file.
-- uses: bill_cargo
SELECT DISTINCT file, grade, bbls, weight_mt
FROM bill_cargo
