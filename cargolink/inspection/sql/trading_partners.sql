-- uses: known_spellings
WITH companies AS (SELECT DISTINCT spelling, code FROM known_spellings WHERE kind = 'company')
SELECT file, shipper, consignee, sender.code AS shipper_code, receiver.code AS consignee_code
FROM raw_bills
LEFT JOIN companies sender ON sender.spelling = upper(trim(shipper, ' '))
LEFT JOIN companies receiver ON receiver.spelling = upper(trim(consignee, ' '))
