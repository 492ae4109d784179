SELECT org, extract_date, repo_name, count(*) AS commit_count_30d FROM snapshot_commits GROUP BY ALL
