WITH r AS ({{resolve_fetch_attempts}})
SELECT run_id, CASE WHEN ends_with(url, '/jobs') THEN 'listing' ELSE 'posting' END AS kind,
       count(*)::BIGINT AS fetches,
       count(*) FILTER (WHERE result = 'page')::BIGINT AS pages,
       count(*) FILTER (WHERE result = 'empty')::BIGINT AS empties,
       count(*) FILTER (WHERE result = 'failed')::BIGINT AS failures,
       count(*) FILTER (WHERE attempts > 1)::BIGINT AS retried,
       count(*) FILTER (WHERE attempts > 1 AND result = 'page')::BIGINT AS recovered
FROM r GROUP BY ALL
