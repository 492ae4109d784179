SELECT org, repo_id, repo_name, language, stargazers_count, forks_count, open_issues_count, archived, disabled,
       pushed_at, min(extract_date) OVER (PARTITION BY org, repo_id) AS first_seen, extract_date AS last_seen,
       extract_date = max(extract_date) OVER (PARTITION BY org) AS still_listed
FROM latest_repos
QUALIFY extract_date = max(extract_date) OVER (PARTITION BY org, repo_id)
