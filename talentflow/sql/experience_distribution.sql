WITH cur AS (
  SELECT * FROM job_exports
  WHERE snapshot = (SELECT max(snapshot) FROM job_exports) AND job_id IS DISTINCT FROM '错误'),
one AS (
  SELECT jobType, minExperience FROM (
    SELECT *, row_number() OVER (PARTITION BY link_url ORDER BY minExperience) AS rn FROM cur) WHERE rn = 1)
SELECT jobType,
       CASE WHEN minExperience = 'Any (new grads ok)' THEN 0
            ELSE TRY_CAST(NULLIF(regexp_extract(minExperience, '([0-9]+)', 1), '') AS INTEGER) END AS experience_years,
       count(*)::BIGINT AS postings
FROM one GROUP BY ALL
