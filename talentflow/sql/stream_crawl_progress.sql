SELECT * FROM ({{crawl_summary}})
