SELECT org, extract_date, repo_name, sha, author_login, commit_timestamp
FROM snapshot_commits WHERE author_login IS NOT NULL
