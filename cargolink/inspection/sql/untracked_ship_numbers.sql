SELECT imo FROM filings EXCEPT SELECT imo FROM vessels
