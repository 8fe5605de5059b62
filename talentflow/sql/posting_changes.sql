WITH days AS (SELECT snapshot, lag(snapshot) OVER (ORDER BY snapshot) AS prev FROM (SELECT DISTINCT snapshot FROM job_exports)),
sets AS (
  SELECT snapshot, link_url, list_sort(list(DISTINCT [coalesce(job_name, chr(0)), coalesce(salaryRange, chr(0)), coalesce(location, chr(0)), coalesce(jobType, chr(0))])) AS s
  FROM job_exports GROUP BY snapshot, link_url),
now AS (SELECT sets.*, days.prev FROM sets JOIN days USING (snapshot) WHERE days.prev IS NOT NULL),
was AS (SELECT days.snapshot, sets.link_url, sets.s FROM sets JOIN days ON sets.snapshot = days.prev)
SELECT coalesce(n.snapshot, w.snapshot) AS snapshot, coalesce(n.link_url, w.link_url) AS link_url,
       CASE WHEN w.s IS NULL THEN 'new' WHEN n.s IS NULL THEN 'closed' ELSE 'changed' END AS change
FROM now n FULL OUTER JOIN was w ON n.snapshot = w.snapshot AND n.link_url IS NOT DISTINCT FROM w.link_url
WHERE w.s IS NULL OR n.s IS NULL OR n.s <> w.s
