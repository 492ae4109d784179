SELECT *, min(activity_week) OVER (PARTITION BY org, extract_date, repo_name, author_login) AS first_active_week,
       CASE WHEN activity_week = first_active_week THEN 'new' ELSE 'returning' END AS contributor_status
FROM (
    SELECT org, extract_date, repo_name, author_login, activity_week, count(*) AS weekly_commit_count
    FROM snapshot_commits WHERE author_login IS NOT NULL GROUP BY ALL)
