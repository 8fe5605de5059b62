WITH rows AS (SELECT DISTINCT * FROM load_batches),
g AS (
  SELECT load_id, target, batch_no,
         bool_or(NOT ok) AS any_failed, bool_or(ok) AS any_ok,
         max(n_rows) AS n_rows, count(*)::BIGINT AS attempts
  FROM rows GROUP BY load_id, target, batch_no),
last AS (
  SELECT load_id, target, batch_no, error AS last_error FROM (
    SELECT *, row_number() OVER (PARTITION BY load_id, target, batch_no ORDER BY attempted_at DESC, error DESC NULLS LAST) AS rn
    FROM rows) WHERE rn = 1)
SELECT g.load_id, g.target, g.batch_no, g.n_rows, last.last_error, g.attempts
FROM g JOIN last USING (load_id, target, batch_no)
WHERE any_failed AND NOT any_ok
