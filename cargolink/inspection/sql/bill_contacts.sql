SELECT file, coalesce(notification, consignee, shipper) AS contact FROM raw_bills
