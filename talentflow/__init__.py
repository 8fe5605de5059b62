"""talentflow: a Spark-native job-posting catalog.

It turns captured crawl data (a company directory, fetched listing and posting
pages, saved daily exports, run outcomes and logs, a load ledger and landed
files) into analysis-ready tables.  Every operator is a function from
DataFrames to a DataFrame; ``talentflow.plans`` holds the jobs that read the
tables from a folder and run them.
"""
