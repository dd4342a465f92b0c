-- Company and place codes of each raw bill.
-- uses: numbered_bills, known_spellings
WITH companies AS (FROM known_spellings WHERE kind = 'company'),
places AS (FROM known_spellings WHERE kind = 'port'),
typed AS (
    SELECT bill_id, file,
        upper(trim(COLUMNS(['shipper', 'consignee', 'notification', 'port', 'destination']), ' '))
    FROM numbered_bills
)
SELECT bill_id, file,
    ifnull(sender.code, '') AS shipper,
    ifnull(receiver.code, '') AS consignee,
    ifnull(notified.code, '') AS notification,
    ifnull(origin.lo_city_code, '') AS ld_city_decl,
    ifnull(origin.lo_country_code, '') AS ld_country_decl,
    origin.port_code AS port_custom,
    ifnull(goal.lo_city_code, '') AS dis_city_decl,
    ifnull(goal.lo_country_code, '') AS dis_country_decl
FROM typed
LEFT JOIN companies sender ON sender.spelling = typed.shipper
LEFT JOIN companies receiver ON receiver.spelling = typed.consignee
LEFT JOIN companies notified ON notified.spelling = typed.notification
LEFT JOIN places origin ON origin.spelling = typed.port
LEFT JOIN places goal ON goal.spelling = typed.destination
