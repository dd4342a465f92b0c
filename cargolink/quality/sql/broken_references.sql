-- Ids that the column they point to lacks.
SELECT link, missing_value, count(*) AS row_count
FROM (
    SELECT 'port_calls.vessel', vessel::VARCHAR FROM port_calls ANTI JOIN vessels USING (vessel)
    UNION ALL
    SELECT 'encounters.vessel1', vessel1::VARCHAR
    FROM encounters ANTI JOIN vessels ON vessel = vessel1
    UNION ALL
    SELECT 'encounters.vessel2', vessel2::VARCHAR
    FROM encounters ANTI JOIN vessels ON vessel = vessel2
    UNION ALL
    SELECT 'port_calls.poi', poi::VARCHAR FROM port_calls ANTI JOIN sites USING (poi)
    UNION ALL
    SELECT 'overrides.poi', poi::VARCHAR FROM overrides ANTI JOIN sites USING (poi)
    UNION ALL
    SELECT 'vessels.imo', imo::VARCHAR FROM vessels ANTI JOIN tankers USING (imo)
    UNION ALL
    SELECT 'sites.port', port::VARCHAR FROM sites ANTI JOIN ports ON code = port
    UNION ALL
    SELECT 'overrides.file', file FROM overrides ANTI JOIN raw_bills USING (file)
) AS dangling(link, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
