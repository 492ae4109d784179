SELECT org, extract_date, repo_name, author_login, count(*) AS total_commits
FROM snapshot_commits WHERE author_login IS NOT NULL GROUP BY ALL
