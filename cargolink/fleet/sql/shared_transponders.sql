-- Tracking ids that have clashing stays.
-- uses: merged_port_stays, clashing_stays
SELECT vessel, stays, overlapping_stays, overlapping_stays / stays AS overlap_share
FROM (SELECT vessel, count(*) AS stays FROM merged_port_stays GROUP BY vessel)
JOIN (SELECT vessel, count(*) AS overlapping_stays FROM clashing_stays GROUP BY vessel) USING (vessel)
