SELECT org, extract_date, repo_id, repo_name, stargazers_count, forks_count, count(sha) AS commit_count_30d
FROM selected_repos LEFT JOIN snapshot_commits USING (org, extract_date, repo_name)
GROUP BY ALL
