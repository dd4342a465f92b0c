-- All rows in `fresh` of the files that have a row which is not retained.
-- uses: retained_rows
SELECT fresh.*
FROM fresh
SEMI JOIN (
    SELECT * EXCLUDE (update_time_arr) FROM fresh
    EXCEPT
    SELECT * EXCLUDE (update_time_arr) FROM retained_rows
) USING (file)
