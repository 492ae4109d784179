SELECT * FROM repo_records
