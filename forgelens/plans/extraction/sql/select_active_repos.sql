SELECT * FROM landed_repos
