-- Unknown company names and known spellings that share at least 70% of their trigrams.
-- uses: typed_texts, known_spellings
WITH known AS (SELECT DISTINCT spelling FROM known_spellings WHERE kind = 'company'),
grams AS (
    SELECT *, count(*) OVER (PARTITION BY spelling) AS size
    FROM (
        SELECT DISTINCT spelling,
            substr(spelling, unnest(range(1, length(spelling) - 1)), 3) AS gram
        FROM (SELECT spelling FROM typed_texts WHERE lookup_name = 'company' UNION FROM known)
    )
)
SELECT t.spelling AS typed_name, k.spelling, count(*) / (t.size + k.size - count(*)) AS similarity
FROM (FROM grams ANTI JOIN known USING (spelling)) t
JOIN (FROM grams SEMI JOIN known USING (spelling)) k USING (gram)
GROUP BY t.spelling, k.spelling, t.size, k.size
HAVING 10 * count(*) >= 7 * (t.size + k.size - count(*))
