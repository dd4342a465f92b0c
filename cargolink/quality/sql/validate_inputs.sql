-- The profile of every input table.
SELECT 'raw_bills' AS table_name, *
FROM (WITH profiled AS (FROM raw_bills) FROM ({{table_profile}}))
UNION ALL
SELECT 'filings', * FROM (WITH profiled AS (FROM filings) FROM ({{table_profile}}))
UNION ALL
SELECT 'overrides', * FROM (WITH profiled AS (FROM overrides) FROM ({{table_profile}}))
UNION ALL
SELECT 'aliases', * FROM (WITH profiled AS (FROM aliases) FROM ({{table_profile}}))
UNION ALL
SELECT 'cargo_catalog', * FROM (WITH profiled AS (FROM cargo_catalog) FROM ({{table_profile}}))
UNION ALL
SELECT 'port_calls', * FROM (WITH profiled AS (FROM port_calls) FROM ({{table_profile}}))
UNION ALL
SELECT 'encounters', * FROM (WITH profiled AS (FROM encounters) FROM ({{table_profile}}))
UNION ALL
SELECT 'vessels', * FROM (WITH profiled AS (FROM vessels) FROM ({{table_profile}}))
UNION ALL
SELECT 'tankers', * FROM (WITH profiled AS (FROM tankers) FROM ({{table_profile}}))
UNION ALL
SELECT 'sites', * FROM (WITH profiled AS (FROM sites) FROM ({{table_profile}}))
UNION ALL
SELECT 'ports', * FROM (WITH profiled AS (FROM ports) FROM ({{table_profile}}))
UNION ALL
SELECT 'site_commodities', *
FROM (WITH profiled AS (FROM site_commodities) FROM ({{table_profile}}))
