-- The number of each bill's dated candidates, and of the capable ones.
-- uses: numbered_classes, timed_candidates, capable_pairs
SELECT file, imo, bill_date, grade, cmdty,
    (SELECT count(date_depart) FROM timed_candidates c WHERE c.bill_id = b.bill_id) AS candidates,
    (SELECT count(date_depart) FROM capable_pairs c WHERE c.bill_id = b.bill_id)
        AS capable_candidates
FROM numbered_classes b
