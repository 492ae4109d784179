SELECT org, extract_date, repo_name, sha, raw_date FROM landed_commits
