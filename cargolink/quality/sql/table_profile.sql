-- Rows, repeats, nulls and distinct values for each column of a table `profiled`.
SELECT name AS column_name, value[1] AS row_count,
    value[1] - (SELECT count(*) FROM (SELECT DISTINCT * FROM profiled)) AS repeated_rows,
    value[1] - value[2] AS null_count, value[3] AS distinct_count
FROM (
    UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0' FROM profiled
    ) ON COLUMNS(*)
)
