SELECT bill_date, file FROM raw_bills ORDER BY bill_date DESC NULLS FIRST, file NULLS LAST
