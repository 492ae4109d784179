SELECT org, repo_name, count(*) FILTER (activity_date BETWEEN last_day - 56 AND last_day - 29) AS prior_commits,
       count(*) FILTER (activity_date BETWEEN last_day - 28 AND last_day - 1) AS actual_commits
FROM history JOIN spans USING (org)
GROUP BY ALL HAVING bool_or(activity_date < last_day - 28)
