WITH t AS (
  SELECT *, list_filter(string_split(regexp_replace(salaryRange, '[^0-9.\-]', '', 'g'), '-'), lambda x: x <> '') AS toks
  FROM job_exports)
SELECT snapshot, source_file, link_url, job_id,
       CASE WHEN job_id = '错误' THEN 'error_row'
            WHEN NOT coalesce(regexp_full_match(link_url, 'https://board\.example/companies/[^/]+/jobs/[^/]+'), false) THEN 'bad_link'
            WHEN salaryRange <> '' AND coalesce(list_bool_or(list_transform(toks, lambda x: NOT regexp_full_match(x, '[0-9]+\.?[0-9]*|\.[0-9]+'))), false) THEN 'bad_salary'
            WHEN job_id = '未知' THEN 'no_id'
            ELSE 'valid' END AS reason
FROM t
