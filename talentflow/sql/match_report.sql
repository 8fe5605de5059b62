WITH j AS (SELECT * FROM job_exports WHERE snapshot = (SELECT max(snapshot) FROM job_exports)),
d AS (SELECT name FROM directory WHERE snapshot = (SELECT max(snapshot) FROM directory)),
m AS (SELECT d.name IS NOT NULL AS matched FROM j LEFT JOIN d ON j.company = d.name)
SELECT count(*)::BIGINT AS total, count(*) FILTER (WHERE matched)::BIGINT AS matched,
       count(*) FILTER (WHERE NOT matched)::BIGINT AS unmatched
FROM m
