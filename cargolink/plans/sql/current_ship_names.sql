-- Tanker filings that are the latest both of their name and of their number.
-- uses: named_filings
SELECT DISTINCT ship_name, imo, filing_date
FROM named_filings
QUALIFY filing_date = max(filing_date) OVER (PARTITION BY imo)
    AND filing_date = max(filing_date) OVER (PARTITION BY ship_name)
    AND is_tanker AND ship_name IS NOT NULL AND imo IS NOT NULL
