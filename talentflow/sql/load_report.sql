WITH rows AS (SELECT DISTINCT * FROM load_batches),
t AS (
  SELECT load_id, target,
         coalesce(sum(n_rows) FILTER (WHERE ok), 0)::BIGINT AS loaded,
         coalesce(sum(n_rows) FILTER (WHERE NOT ok), 0)::BIGINT AS failed
  FROM rows GROUP BY load_id, target),
v AS (
  SELECT *, CASE WHEN failed = 0 THEN 'ok' WHEN loaded > 0 AND failed > 0 THEN 'partial' ELSE 'failed' END AS status
  FROM t)
SELECT load_id, target, loaded, failed, status, status <> 'failed' AS passed FROM v
UNION ALL
SELECT load_id, NULL, sum(loaded)::BIGINT, sum(failed)::BIGINT, NULL, bool_or(status <> 'failed') FROM v GROUP BY load_id
