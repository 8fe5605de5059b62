SELECT run_id, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE outcome = 'ok')::BIGINT AS ok,
       count(*) FILTER (WHERE outcome = 'timeout')::BIGINT AS timeouts,
       count(*) FILTER (WHERE outcome = 'http_error')::BIGINT AS http_errors,
       count(*) FILTER (WHERE outcome = 'error')::BIGINT AS errors,
       count(*) FILTER (WHERE outcome = 'ok' AND coalesce(length(html), 0) = 0)::BIGINT AS empty_ok,
       coalesce(sum(strlen(html)), 0)::BIGINT AS html_bytes,
       max(length(html))::INTEGER AS max_html_chars
FROM captures GROUP BY run_id
