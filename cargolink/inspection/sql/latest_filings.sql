FROM filings
WHERE imo IS NOT NULL
QUALIFY filing_date = max(filing_date) OVER (PARTITION BY imo)
