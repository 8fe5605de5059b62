SELECT date_trunc('hour', timezone('UTC', fetched_at)) AS window_start, outcome, count(*)::BIGINT AS attempts
FROM captures
GROUP BY ALL
