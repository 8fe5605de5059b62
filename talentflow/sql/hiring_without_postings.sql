WITH d AS (
  SELECT slug, id, name FROM (
    SELECT *, row_number() OVER (PARTITION BY slug ORDER BY ordinal) AS rn
    FROM directory WHERE snapshot = (SELECT max(snapshot) FROM directory) AND slug IS NOT NULL) WHERE rn = 1 AND isHiring),
p AS (
  SELECT DISTINCT regexp_extract(link_url, '/companies/([^/]+)', 1) AS slug
  FROM job_exports WHERE snapshot = (SELECT max(snapshot) FROM job_exports))
SELECT slug, id, name FROM d WHERE slug NOT IN (SELECT slug FROM p WHERE slug <> '')
