SELECT * FROM ({{digest_run_logs}})
