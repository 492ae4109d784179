SELECT org, extract_date, activity_rank AS line, repo_name, language, stargazers_count, forks_count
FROM selected_repos WHERE activity_rank <= 20
