SELECT * FROM ({{load_report}})
