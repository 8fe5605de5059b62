SELECT slug,
       count(*)::BIGINT AS runs,
       count(epoch(finished_at) - epoch(started_at))::BIGINT AS finished,
       count(*) FILTER (WHERE outcome = 'timeout')::BIGINT AS timeouts,
       median(epoch(finished_at) - epoch(started_at)) AS median_s,
       max(epoch(finished_at) - epoch(started_at)) AS max_s
FROM crawl_outcomes
GROUP BY slug
