WITH days AS (SELECT snapshot, lag(snapshot) OVER (ORDER BY snapshot) AS prev FROM (SELECT DISTINCT snapshot FROM job_exports)),
l AS (SELECT DISTINCT NULLIF(regexp_extract(link_url, '/companies/([^/]+)', 1), '') AS slug, snapshot, link_url FROM job_exports),
l2 AS (SELECT * FROM l WHERE slug IS NOT NULL),
now AS (SELECT l2.slug, l2.snapshot, l2.link_url FROM l2),
was AS (SELECT l2.slug, days.snapshot, l2.link_url FROM l2 JOIN days ON l2.snapshot = days.prev),
j AS (
  SELECT coalesce(n.slug, w.slug) AS slug, coalesce(n.snapshot, w.snapshot) AS snapshot,
         n.link_url IS NOT NULL AS present, w.link_url IS NOT NULL AS before
  FROM now n FULL OUTER JOIN was w ON n.slug = w.slug AND n.snapshot = w.snapshot AND n.link_url = w.link_url)
SELECT slug, snapshot,
       count(*) FILTER (WHERE present)::BIGINT AS open,
       count(*) FILTER (WHERE present AND NOT before)::BIGINT AS opened,
       count(*) FILTER (WHERE before AND NOT present)::BIGINT AS closed
FROM j GROUP BY slug, snapshot
