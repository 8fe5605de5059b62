SELECT run_id, url, result, attempts, final_status, fetched_at FROM ({{resolve_fetch_attempts}})
