SELECT org, extract_date, repo_id, repo_name, full_name, language, stargazers_count, forks_count,
       open_issues_count, created_at, updated_at, pushed_at
FROM selected_repos
