SELECT author_login, count(*) AS commit_count, count(DISTINCT (org, repo_name)) AS repo_count,
       count(DISTINCT activity_week) AS active_weeks
FROM people_history GROUP BY ALL
