SELECT run_id, ordinal, slug, outcome, timezone('UTC', started_at) AS started_at,
       row_number() OVER w AS position,
       sum(CASE WHEN outcome = 'success' THEN 1 ELSE 0 END) OVER w::BIGINT AS done_ok,
       sum(CASE WHEN outcome = 'success' THEN 0 ELSE 1 END) OVER w::BIGINT AS done_failed
FROM crawl_outcomes
WINDOW w AS (PARTITION BY run_id ORDER BY started_at, ordinal, slug, outcome ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
