-- The stays during which their tracking id also has a stay with other times.
-- uses: merged_port_stays
SELECT own.*
FROM merged_port_stays own
SEMI JOIN merged_port_stays other ON other.vessel = own.vessel
    AND other.date_arrive < own.date_depart AND own.date_arrive < other.date_depart
    AND (other.date_arrive, other.date_depart) != (own.date_arrive, own.date_depart)
