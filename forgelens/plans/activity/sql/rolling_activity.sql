SELECT org, repo_name, day.activity_date, count(*) FILTER (history.activity_date = day.activity_date) AS commit_count,
       count(*) AS commit_count_30d, count(DISTINCT author_login) AS author_count_30d
FROM (SELECT DISTINCT org, repo_name, activity_date FROM history) AS day JOIN history USING (org, repo_name)
WHERE history.activity_date BETWEEN day.activity_date - 29 AND day.activity_date
GROUP BY org, repo_name, day.activity_date
