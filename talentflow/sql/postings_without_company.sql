WITH pairs AS (
  SELECT DISTINCT link_url, company FROM job_exports WHERE snapshot = (SELECT max(snapshot) FROM job_exports)),
d AS (SELECT * FROM directory WHERE snapshot = (SELECT max(snapshot) FROM directory)),
s AS (
  SELECT link_url, company, NULLIF(regexp_extract(link_url, '/companies/([^/]+)', 1), '') AS slug FROM pairs)
SELECT link_url, company, slug,
       NOT EXISTS (SELECT 1 FROM d WHERE d.slug = s.slug) AS by_slug,
       NOT EXISTS (SELECT 1 FROM d WHERE d.name = s.company) AS by_name
FROM s
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.slug = s.slug) OR NOT EXISTS (SELECT 1 FROM d WHERE d.name = s.company)
