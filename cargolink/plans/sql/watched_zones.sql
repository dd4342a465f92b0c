-- The lightering zones at which a call needs confirming.
SELECT DISTINCT poi
FROM sites
WHERE poi IN (104142, 105016) AND site_type = 'Lightering Zone'
