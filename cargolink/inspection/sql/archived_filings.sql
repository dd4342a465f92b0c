SELECT * FROM filings
