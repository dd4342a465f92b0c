-- Cleaned calls beside their ship, site and port.
-- uses: clean_port_calls
SELECT c.*, v.imo, s.* EXCLUDE (poi), p.port_name, p.country
FROM clean_port_calls c
JOIN vessels v USING (vessel)
JOIN sites s USING (poi)
JOIN ports p ON p.code = s.port
