-- The rows of a table `published`, one per file, that a table `fresh` still holds.
SELECT published.*
FROM published
SEMI JOIN (
    SELECT * EXCLUDE (update_time_arr) FROM published
    INTERSECT
    SELECT * EXCLUDE (update_time_arr) FROM fresh
) USING (file)
