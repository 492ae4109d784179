SELECT org, extract_date, repo_id, stargazers_count, count(*) AS commit_count_30d,
       count(DISTINCT author_login) AS author_count
FROM selected_repos JOIN snapshot_commits USING (org, extract_date, repo_name)
WHERE stargazers_count >= 0 GROUP BY ALL
