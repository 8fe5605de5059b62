WITH RECURSIVE nodes AS (
  SELECT slug, coalesce(name, slug) AS name, website FROM (
    SELECT *, row_number() OVER (PARTITION BY slug ORDER BY snapshot DESC, ordinal) AS rn
    FROM directory WHERE slug IS NOT NULL) WHERE rn = 1),
hosts AS (
  SELECT slug,
         NULLIF(regexp_replace(regexp_replace(regexp_extract(regexp_replace(lower(website), '^[a-z][a-z0-9+.\-]*://', ''), '^([^/?#]*)', 1), '^www\.', ''), '\.+$', ''), '') AS host,
         regexp_replace(lower(name), '[^\p{L}\p{Nd}]', '', 'g') AS k
  FROM nodes),
memb AS (
  SELECT slug, 'h:' || host AS g FROM hosts WHERE host IS NOT NULL
  UNION SELECT slug, 'n:' || k FROM hosts WHERE k <> ''),
edges AS (SELECT a.slug AS s, b.slug AS t FROM memb a JOIN memb b ON a.g = b.g),
reach(s, t) AS (
  SELECT slug, slug FROM nodes
  UNION
  SELECT r.s, e.t FROM reach r JOIN edges e ON r.t = e.s)
SELECT s AS slug, min(t) AS cluster, count(DISTINCT t)::BIGINT AS size
FROM reach GROUP BY s
