-- The distinct raw bills, each with a number that keeps versions of one file apart.
SELECT row_number() OVER () AS bill_id, *
FROM (SELECT DISTINCT * FROM raw_bills)
