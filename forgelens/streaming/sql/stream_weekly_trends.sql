SELECT org, repo_name, activity_week, count(DISTINCT sha) AS commit_count FROM commit_records GROUP BY ALL
