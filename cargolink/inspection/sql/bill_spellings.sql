SELECT file, upper(trim(COLUMNS(['vessel', 'grade', 'shipper']), ' ')) FROM raw_bills
