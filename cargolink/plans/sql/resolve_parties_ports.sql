-- Company and place codes by file.
-- uses: bill_parties
SELECT DISTINCT * EXCLUDE (bill_id)
FROM bill_parties
