SELECT org, extract_date, repo_name, sha, repo_id
FROM commit_records LEFT JOIN selected_ids USING (org, extract_date, repo_name)
