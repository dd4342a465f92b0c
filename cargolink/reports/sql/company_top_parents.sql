-- Each shipper walked from buyer to buyer, until there is none or one comes again.
-- uses: normalize_bills, known_spellings
WITH RECURSIVE shippers AS (
    SELECT shipper, count(*) AS bills, sum(bbls)::BIGINT AS bbls
    FROM normalize_bills
    WHERE shipper <> ''
    GROUP BY shipper
),
buyers AS (
    SELECT company, min(code) AS buyer
    FROM (SELECT shipper AS company FROM shippers UNION SELECT code FROM aliases)
    JOIN known_spellings ON spelling = upper(trim(company, ' '))
    WHERE kind = 'company' AND code NOT IN ('', company)
    GROUP BY company
),
walk(shipper, company, visited) AS (
    SELECT shipper, shipper, [shipper] FROM shippers
    UNION ALL
    SELECT shipper, buyer, list_append(visited, buyer)
    FROM walk
    JOIN buyers USING (company)
    WHERE NOT list_contains(visited, buyer)
)
SELECT shipper, company AS top_parent, (len(visited) - 1)::INT AS hops, bills, bbls
FROM shippers
LEFT JOIN (FROM walk ANTI JOIN buyers USING (company)) USING (shipper)
