SELECT org, extract_date, repo_name, author_login, activity_week, count(*) AS weekly_commit_count
FROM snapshot_commits WHERE author_login IS NOT NULL GROUP BY ALL
