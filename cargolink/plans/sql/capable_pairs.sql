-- Candidates at a site that is listed for the bill's commodity.
-- uses: timed_candidates
SELECT c.* EXCLUDE (tracked, poi_cmdty, time_diff), h.loadunl, c.time_diff
FROM timed_candidates c
JOIN site_commodities h ON h.poi = c.poi_depart AND h.cmdty = c.cmdty
