SELECT org, repo_name, activity_week, count(*) AS commit_count, count(DISTINCT author_login) AS author_count,
       count(*) FILTER (author_login IS NULL) AS unattributed_count
FROM history GROUP BY ALL
