-- Each non-null free text of each raw bill, normalised, with the lookup that serves it.
SELECT bill_id, file, update_time, name AS field_name, upper(trim(value, ' ')) AS spelling,
    CASE WHEN name = 'vessel' THEN 'ship'
         WHEN name = 'grade' THEN 'grade'
         WHEN name IN ('port', 'destination') THEN 'port'
         ELSE 'company' END AS lookup_name
FROM (
    UNPIVOT (SELECT row_number() OVER () AS bill_id, * FROM raw_bills)
    ON vessel, grade, shipper, consignee, notification, port, destination
)
