-- The listed customs type codes are those of tankers.
FROM filings WHERE vessel_type NOT IN ('111', '112', '140', '150', '210', '229')
