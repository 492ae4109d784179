SELECT org, extract_date, repo_name, sha, author_login, author_id, commit_author_name, commit_author_email,
       commit_timestamp, message, repo_id
FROM snapshot_commits LEFT JOIN selected_ids USING (org, extract_date, repo_name)
