-- All candidates with their gap in days, rounded half away from zero in whole microseconds.
-- uses: tracked_candidates, manual_candidates
SELECT * EXCLUDE (micros),
    (sign(micros) * ((abs(micros) + 4320000) // 8640000) * 0.0001)::DECIMAL(12, 4) AS time_diff
FROM (
    SELECT *, epoch_us(date_depart) - epoch_us(bill_date) AS micros
    FROM (
        SELECT *, true AS tracked FROM tracked_candidates
        UNION ALL BY NAME
        SELECT *, false AS tracked FROM manual_candidates
    )
)
