SELECT 'directory' AS table_name, count(*)::BIGINT AS n_rows FROM directory
UNION ALL SELECT 'captures', count(*) FROM captures
UNION ALL SELECT 'job_exports', count(*) FROM job_exports
UNION ALL SELECT 'crawl_outcomes', count(*) FROM crawl_outcomes
UNION ALL SELECT 'crawl_logs', count(*) FROM crawl_logs
UNION ALL SELECT 'load_batches', count(*) FROM load_batches
UNION ALL SELECT 'landed_files', count(*) FROM landed_files
