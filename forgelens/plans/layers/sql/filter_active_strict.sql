SELECT * FROM latest_repos WHERE NOT archived AND NOT disabled
