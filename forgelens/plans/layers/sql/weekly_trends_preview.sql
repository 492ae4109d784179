SELECT *, row_number() OVER (
    PARTITION BY org, extract_date ORDER BY repo_name, activity_week NULLS FIRST)::INT AS line
FROM (SELECT org, extract_date, repo_name, activity_week, count(*) AS commit_count FROM snapshot_commits GROUP BY ALL)
QUALIFY line <= 20
