SELECT link_url, min(company) AS company, min(snapshot) AS first_seen, max(snapshot) AS last_seen,
       count(DISTINCT snapshot)::BIGINT AS days_seen
FROM job_exports
WHERE link_url IS NOT NULL
GROUP BY link_url
