WITH wl AS (
  SELECT row_number() OVER (ORDER BY ordinal, id) AS number, slug, coalesce(name, slug) AS name
  FROM directory WHERE snapshot = (SELECT max(snapshot) FROM directory) AND slug IS NOT NULL),
t AS (SELECT count(*)::BIGINT AS total FROM wl)
SELECT number::BIGINT AS number, slug, name, total, (total - least(10, total))::BIGINT AS remaining
FROM wl, t WHERE number <= 10
