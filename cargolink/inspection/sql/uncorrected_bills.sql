SELECT raw_bills.* FROM raw_bills ANTI JOIN overrides USING (file)
