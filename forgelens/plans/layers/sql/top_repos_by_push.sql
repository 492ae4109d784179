SELECT org, extract_date, activity_rank, repo_id, repo_name, pushed_at FROM selected_repos
