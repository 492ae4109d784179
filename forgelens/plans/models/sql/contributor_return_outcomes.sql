SELECT org, repo_name, author_login, count(*) FILTER (activity_date < last_day - 28) AS prior_commits,
       bool_or(activity_date BETWEEN last_day - 28 AND last_day - 1) AS returned
FROM history JOIN spans USING (org)
WHERE author_login IS NOT NULL GROUP BY ALL HAVING prior_commits > 0
