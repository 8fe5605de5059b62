WITH per AS (
  SELECT run_id, slug, outcome FROM (
    SELECT run_id, slug, outcome,
           row_number() OVER (PARTITION BY run_id, slug ORDER BY started_at DESC, outcome DESC) AS rn
    FROM crawl_outcomes) WHERE rn = 1),
seq AS (
  SELECT slug, run_id, outcome,
         lag(run_id) OVER (PARTITION BY slug ORDER BY run_id) AS prev_run_id,
         lag(outcome) OVER (PARTITION BY slug ORDER BY run_id) AS prev_outcome
  FROM per)
SELECT slug, run_id, prev_run_id, prev_outcome, outcome
FROM seq
WHERE prev_run_id IS NOT NULL AND outcome IS DISTINCT FROM prev_outcome
