WITH j AS (SELECT * FROM job_exports WHERE snapshot = (SELECT max(snapshot) FROM job_exports)),
d AS (SELECT * FROM directory WHERE snapshot = (SELECT max(snapshot) FROM directory)),
cols AS (SELECT table_name AS t, list(column_name ORDER BY ordinal_position) AS f FROM information_schema.columns GROUP BY table_name),
added AS (SELECT ['company_id', 'slug', 'description', 'one_liner', 'long_description', 'website', 'team_size', 'founded_year',
                  'all_locations', 'hq_location', 'total_funding', 'latest_funding_stage', 'logo_url', 'batch', 'tags',
                  'dir_snapshot', 'ordinal'] AS a)
SELECT 'directory' AS table_name, true AS readable, (SELECT count(*) FROM directory)::BIGINT AS n_rows,
       len(f)::INTEGER AS n_fields, f AS fields, NULL::VARCHAR[] AS added
FROM cols WHERE t = 'directory'
UNION ALL
SELECT 'job_exports', true, (SELECT count(*) FROM job_exports)::BIGINT, len(f)::INTEGER, f, NULL::VARCHAR[]
FROM cols WHERE t = 'job_exports'
UNION ALL
SELECT 'jobs_enriched', true, (SELECT count(*) FROM j LEFT JOIN d ON j.company = d.name)::BIGINT,
       (len(f) + len(a))::INTEGER, list_concat(f, a), a
FROM cols, added WHERE t = 'job_exports'
