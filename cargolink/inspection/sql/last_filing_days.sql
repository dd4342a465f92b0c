-- uses: named_filings
SELECT ship_name, max(filing_date) AS filing_date FROM named_filings GROUP BY ALL
