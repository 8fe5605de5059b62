WITH j AS (SELECT * FROM job_exports WHERE snapshot = (SELECT max(snapshot) FROM job_exports)),
d AS (SELECT * FROM directory WHERE snapshot = (SELECT max(snapshot) FROM directory))
SELECT 'companies' AS target, (SELECT count(*) FROM d)::BIGINT AS n_rows, 21 AS n_columns
UNION ALL SELECT 'jobs', (SELECT count(*) FROM j)::BIGINT, 19
UNION ALL SELECT 'jobs_enriched', (SELECT count(*) FROM j LEFT JOIN d ON j.company = d.name)::BIGINT, 36
