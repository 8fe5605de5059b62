WITH cur AS (SELECT * FROM job_exports WHERE snapshot = (SELECT max(snapshot) FROM job_exports)),
one AS (
  SELECT link_url, salaryRange, NULLIF(regexp_extract(link_url, '/companies/([^/]+)', 1), '') AS slug FROM (
    SELECT *, row_number() OVER (PARTITION BY link_url ORDER BY salaryRange) AS rn FROM cur) WHERE rn = 1),
toks AS (SELECT *, list_filter(string_split(regexp_replace(salaryRange, '[^0-9.\-]', '', 'g'), '-'), lambda x: x <> '') AS t FROM one),
sal AS (
  SELECT link_url, slug,
         CASE WHEN NOT coalesce(list_bool_or(list_transform(t, lambda x: NOT regexp_full_match(x, '[0-9]+\.?[0-9]*|\.[0-9]+'))), false)
              THEN TRY_CAST(t[1] AS DOUBLE) END AS lo,
         CASE WHEN NOT coalesce(list_bool_or(list_transform(t, lambda x: NOT regexp_full_match(x, '[0-9]+\.?[0-9]*|\.[0-9]+'))), false)
              THEN TRY_CAST(coalesce(t[2], t[1]) AS DOUBLE) END AS hi
  FROM toks),
d AS (
  SELECT slug, latest_funding_stage FROM (
    SELECT *, row_number() OVER (PARTITION BY slug ORDER BY ordinal) AS rn
    FROM directory WHERE snapshot = (SELECT max(snapshot) FROM directory) AND slug IS NOT NULL) WHERE rn = 1)
SELECT d.latest_funding_stage, count(*)::BIGINT AS postings, count(lo)::BIGINT AS with_salary,
       min(lo) AS min_low, max(hi) AS max_high, avg(lo) AS avg_low
FROM sal LEFT JOIN d ON sal.slug = d.slug
GROUP BY d.latest_funding_stage
