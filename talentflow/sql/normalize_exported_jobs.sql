WITH t AS (
  SELECT *, list_filter(string_split(regexp_replace(salaryRange, '[^0-9.\-]', '', 'g'), '-'), lambda x: x <> '') AS toks
  FROM job_exports),
b AS (
  SELECT *, coalesce(list_bool_or(list_transform(toks, lambda x: NOT regexp_full_match(x, '[0-9]+\.?[0-9]*|\.[0-9]+'))), false) AS bad
  FROM t)
SELECT snapshot, source_file, link_url,
       NULLIF(regexp_extract(link_url, '/companies/([^/]+)', 1), '') AS slug,
       job_id,
       CASE WHEN job_id = '错误' THEN 'error' WHEN job_id = '未知' THEN 'no_id' ELSE 'ok' END AS status,
       CASE WHEN NOT bad THEN TRY_CAST(toks[1] AS DOUBLE) END AS salary_min,
       CASE WHEN NOT bad THEN TRY_CAST(coalesce(toks[2], toks[1]) AS DOUBLE) END AS salary_max,
       bad AS bad_salary,
       CASE WHEN minExperience = 'Any (new grads ok)' THEN 0
            ELSE TRY_CAST(NULLIF(regexp_extract(minExperience, '([0-9]+)', 1), '') AS INTEGER) END AS experience_years,
       coalesce(contains(location, 'Remote'), false) AS remote
FROM b
