WITH s AS (
  SELECT *, sum(CASE WHEN attempt = 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY run_id, url ORDER BY fetched_at, capture_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq
  FROM captures),
l AS (
  SELECT * FROM (SELECT *, max(seq) OVER (PARTITION BY run_id, url) AS last FROM s)
  WHERE seq = last AND attempt BETWEEN 1 AND 3),
p AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, url ORDER BY fetched_at, capture_id) AS pos,
         NOT (outcome = 'timeout' OR (outcome = 'http_error' AND status IS NOT DISTINCT FROM 504)) AS stop
  FROM l),
w AS (
  SELECT *, coalesce(min(CASE WHEN stop THEN pos END) OVER (PARTITION BY run_id, url), count(*) OVER (PARTITION BY run_id, url)) AS walked
  FROM p)
SELECT run_id, url, slug,
       CASE WHEN outcome = 'ok' AND coalesce(length(html), 0) > 0 THEN 'page' WHEN outcome = 'ok' THEN 'empty' ELSE 'failed' END AS result,
       walked::INTEGER AS attempts, status AS final_status, timezone('UTC', fetched_at) AS fetched_at,
       CASE WHEN outcome = 'ok' AND coalesce(length(html), 0) > 0 THEN html END AS html
FROM w WHERE pos = walked
UNION ALL
SELECT run_id, url, NULL, 'failed', 0, NULL, NULL, NULL
FROM captures c
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.run_id IS NOT DISTINCT FROM c.run_id AND l.url IS NOT DISTINCT FROM c.url)
GROUP BY run_id, url
