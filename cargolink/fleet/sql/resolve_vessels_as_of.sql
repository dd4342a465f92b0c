-- Each bill with the latest tanker filings of its ship's name up to its date.
-- uses: named_filings
SELECT DISTINCT b.*, f.imo, f.filing_date
FROM (SELECT DISTINCT file, upper(trim(vessel, ' ')) AS ship_name, bill_date FROM raw_bills) b
LEFT JOIN (FROM named_filings WHERE is_tanker AND imo IS NOT NULL) f
    ON f.ship_name = b.ship_name AND f.filing_date <= b.bill_date
QUALIFY rank() OVER (PARTITION BY file, b.ship_name, bill_date ORDER BY filing_date DESC) = 1
