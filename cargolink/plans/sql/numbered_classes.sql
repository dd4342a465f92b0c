-- The classified bills, each with a number that keeps equal rows apart.
-- uses: classify_commodity
SELECT row_number() OVER () AS bill_id, *
FROM classify_commodity
