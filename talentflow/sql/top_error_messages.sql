WITH lines AS (
  SELECT regexp_replace(regexp_extract(line, '^([^:]*)', 1), '^' || '[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]' || '+|' || '[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]' || '+$', '', 'g') AS kind
  FROM crawl_logs
  WHERE stream = 'stderr' AND NOT regexp_matches(line, '^' || '[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]') AND NOT starts_with(line, 'Traceback')),
c AS (SELECT kind, count(*)::BIGINT AS n FROM lines GROUP BY kind)
SELECT rank::INTEGER AS rank, kind, n FROM (
  SELECT row_number() OVER (ORDER BY n DESC, kind) AS rank, kind, n FROM c)
WHERE rank <= 20
