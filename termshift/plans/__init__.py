"""Jobs that write data: campaigns, the request queue, backups, recovery and feed ingestion.

Each job is called as ``job(spark, data_dir, ...)`` and returns a result read back from its written
output. All jobs accept ``out_dir``, the target warehouse for their versions and records (by
default a new one in the cluster's shared directory), and ``run_id``. Rerunning a job with the same
``out_dir`` and ``run_id`` resumes that run, and is a no-op if the run already completed.
"""
