-- Tracking ids of ships that the register knows as LPG carriers.
SELECT v.vessel
FROM vessels v
JOIN tankers t USING (imo)
WHERE contains(lower(t.ship_type), 'lpg')
