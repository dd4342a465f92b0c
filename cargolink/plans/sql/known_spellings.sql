-- The aliases with their spellings normalised.
SELECT DISTINCT * REPLACE (upper(trim(spelling, ' ')) AS spelling)
FROM aliases
