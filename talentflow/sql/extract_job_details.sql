WITH r AS ({{resolve_fetch_attempts}}),
p AS (
  SELECT run_id, url, html,
         coalesce(NULLIF(regexp_extract(html, 'signup_job_id=([0-9]+)', 1), ''),
                  NULLIF(regexp_extract(html, 'signup_job_id%3D([0-9]+)', 1), ''),
                  NULLIF(regexp_extract(html, 'signup_job_id%253D([0-9]+)', 1), '')) AS job_id,
         regexp_extract(html, '&quot;salaryRange&quot;:&quot;(.*?)&quot;,&quot;equityRange&quot;:&quot;(.*?)&quot;,&quot;minExperience&quot;:&quot;(.*?)&quot;,&quot;minSchoolYear&quot;:&quot;(.*?)&quot;,&quot;visa&quot;:&quot;(.*?)&quot;',
                        ['a', 'b', 'c', 'd', 'e']) AS attrs,
         regexp_extract(html, '<meta[^>]*content="([^"]*)"[^>]*name="description"[^>]*>', 1) AS meta
  FROM r
  WHERE result = 'page' AND regexp_full_match(url, '[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*/companies/[^/]+/jobs/[^/]+'))
SELECT run_id, url, job_id,
       CASE WHEN job_id IS NOT NULL THEN 'https://apply.example/jobs/' || job_id END AS apply_url,
       coalesce(attrs.a, '') AS salaryRange, coalesce(attrs.b, '') AS equityRange, coalesce(attrs.c, '') AS minExperience,
       coalesce(attrs.d, '') AS minSchoolYear, coalesce(attrs.e, '') AS visa,
       regexp_replace(regexp_extract(html, '<div><strong>Location</strong></div><span>(.*?)</span>', 1), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS location,
       regexp_replace(regexp_extract(html, '<div><strong>Job Type</strong></div><span>(.*?)</span>', 1), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS jobType,
       regexp_extract(html, 'hiring_description&quot;:&quot;(.*?)&quot;', 1) AS hiring_description,
       CASE WHEN starts_with(meta, 'Job Description') THEN regexp_replace(substring(meta, 16), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') ELSE '' END AS job_description,
       CASE WHEN job_id IS NOT NULL THEN 'ok' ELSE 'no_id' END AS status
FROM p
