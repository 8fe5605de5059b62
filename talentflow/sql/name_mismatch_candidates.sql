WITH names AS (SELECT DISTINCT name FROM directory WHERE name IS NOT NULL),
companies AS (SELECT company, count(*)::BIGINT AS n_rows FROM job_exports GROUP BY company),
unmatched AS (SELECT * FROM companies WHERE company NOT IN (SELECT name FROM names))
SELECT u.company, n.name, u.n_rows
FROM unmatched u JOIN names n
  ON regexp_replace(lower(u.company), '[^\p{L}\p{Nd}]', '', 'g') = regexp_replace(lower(n.name), '[^\p{L}\p{Nd}]', '', 'g')
