SELECT org, extract_date, repo_name, activity_month, count(*) AS commit_count FROM snapshot_commits GROUP BY ALL
