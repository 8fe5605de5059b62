SELECT run_id,
       count(*)::BIGINT AS processed,
       count(*) FILTER (WHERE outcome = 'success')::BIGINT AS succeeded,
       count(*) FILTER (WHERE outcome IN ('failed', 'timeout', 'error'))::BIGINT AS failed,
       CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) FILTER (WHERE outcome = 'success'))::DOUBLE / count(*), 1) END AS success_rate
FROM crawl_outcomes
GROUP BY run_id
