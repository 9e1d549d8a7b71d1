"""Ready-to-run jobs.

Every job is a function of (spark, root) where `root` is the folder that
holds one `<table>.parquet` dataset per landed table. Jobs read the tables
with their declared schemas, call the plans with the club's default
parameters (`bosun.jobs.common`) and return a DataFrame; publishing jobs
also write below the session's shared checkpoint folder.
"""
