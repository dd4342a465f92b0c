-- Filings with the normalised ship name; the listed customs type codes are those of tankers.
SELECT upper(trim(vessel_name, ' ')) AS ship_name, imo, filing_date,
    vessel_type IN ('111', '112', '140', '150', '210', '229') AS is_tanker
FROM filings
