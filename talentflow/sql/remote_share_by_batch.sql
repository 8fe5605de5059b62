WITH cur AS (SELECT * FROM job_exports WHERE snapshot = (SELECT max(snapshot) FROM job_exports)),
p AS (
  SELECT link_url, first(NULLIF(regexp_extract(link_url, '/companies/([^/]+)', 1), '')) AS slug,
         coalesce(bool_or(contains(location, 'Remote')), false) AS flag
  FROM cur GROUP BY link_url),
d AS (
  SELECT slug, batch FROM (
    SELECT *, row_number() OVER (PARTITION BY slug ORDER BY ordinal) AS rn
    FROM directory WHERE snapshot = (SELECT max(snapshot) FROM directory) AND slug IS NOT NULL) WHERE rn = 1)
SELECT d.batch, count(*)::BIGINT AS postings, count(*) FILTER (WHERE flag)::BIGINT AS remote,
       (count(*) FILTER (WHERE flag))::DOUBLE / count(*) AS share
FROM p LEFT JOIN d ON p.slug = d.slug
GROUP BY d.batch
