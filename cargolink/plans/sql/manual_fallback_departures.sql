-- The manual candidates as they are reported.
-- uses: manual_candidates
SELECT * EXCLUDE (bill_id)
FROM manual_candidates
