-- Each bill with the pool of its candidates: its ship's if that ever departs, else its file's.
-- uses: numbered_classes, loading_departures
SELECT bill_id, cmdty,
    if(imo IN (SELECT imo FROM loading_departures), imo || ' ship', file || ' file') AS pool
FROM numbered_classes
WHERE pool LIKE '% ship' OR file IN (SELECT file FROM overrides WHERE kind = 'departure')
