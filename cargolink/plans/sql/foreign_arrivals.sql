-- Calls abroad at sites that are listed for any commodity.
-- uses: located_calls
SELECT imo, poi AS poi_arrive, date_arrive,
    coalesce(site_type <> 'Lightering Zone', false) AS pc_eligible
FROM located_calls
SEMI JOIN site_commodities USING (poi)
WHERE country <> 'UNITED STATES'
