WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY slug ORDER BY snapshot DESC, ordinal) AS rn
  FROM directory WHERE slug IS NOT NULL)
SELECT slug, id, coalesce(name, slug) AS name, isHiring, team_size, latest_funding_stage, snapshot, ordinal,
       snapshot = (SELECT max(snapshot) FROM directory) AS listed_now
FROM r WHERE rn = 1
