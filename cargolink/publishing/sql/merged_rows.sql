-- The table `published` after a run whose snapshot is `fresh`.
-- uses: retained_rows, delta_rows
FROM retained_rows ANTI JOIN (FROM delta_rows WHERE imo IS NOT NULL) USING (file)
UNION ALL
FROM (WITH offered AS (FROM delta_rows) FROM ({{accepted_rows}}))
