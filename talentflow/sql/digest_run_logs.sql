WITH per AS (
  SELECT run_id, slug, outcome FROM (
    SELECT run_id, slug, outcome,
           row_number() OVER (PARTITION BY run_id, slug ORDER BY started_at DESC, outcome DESC) AS rn
    FROM crawl_outcomes) WHERE rn = 1),
lines AS (SELECT DISTINCT run_id, slug, stream, line_no, line FROM crawl_logs),
ok AS (
  SELECT run_id, slug, string_agg(line, '; ' ORDER BY line_no, line) AS d FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, slug ORDER BY line_no DESC, line DESC) AS rn
    FROM lines WHERE stream = 'stdout' AND regexp_matches(line, '找到|保存|完成'))
  WHERE rn <= 2 GROUP BY run_id, slug),
err AS (
  SELECT run_id, slug, string_agg(line, '; ' ORDER BY line_no, line) AS d FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, slug ORDER BY line_no, line) AS rn
    FROM lines WHERE stream = 'stderr' AND regexp_matches(line, '(?i)error|exception|错误'))
  WHERE rn <= 2 GROUP BY run_id, slug)
SELECT per.run_id, per.slug, per.outcome,
       CASE WHEN per.outcome = 'success' THEN coalesce(ok.d, '') ELSE substring(coalesce(err.d, ''), 1, 150) END AS digest
FROM per
LEFT JOIN ok ON ok.run_id = per.run_id AND ok.slug = per.slug
LEFT JOIN err ON err.run_id = per.run_id AND err.slug = per.slug
