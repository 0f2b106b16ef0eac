SELECT * FROM clean_jobs
