WITH r AS ({{resolve_fetch_attempts}}),
l AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, run_id DESC) AS rn FROM r)
SELECT url, slug, run_id, result, final_status, fetched_at FROM l WHERE rn = 1 AND result <> 'page'
