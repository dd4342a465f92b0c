SELECT imo FROM vessels UNION SELECT imo FROM filings
