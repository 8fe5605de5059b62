WITH cur AS (
  SELECT NULLIF(regexp_extract(link_url, '/companies/([^/]+)', 1), '') AS slug, link_url
  FROM job_exports WHERE snapshot = (SELECT max(snapshot) FROM job_exports)),
c AS (SELECT slug, count(DISTINCT link_url)::BIGINT AS postings FROM cur WHERE slug IS NOT NULL GROUP BY slug)
SELECT rank::INTEGER AS rank, slug, postings FROM (
  SELECT row_number() OVER (ORDER BY postings DESC, slug) AS rank, slug, postings FROM c)
WHERE rank <= 10
