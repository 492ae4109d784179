SELECT * FROM latest_repos
