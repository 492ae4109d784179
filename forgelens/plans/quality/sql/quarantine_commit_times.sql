SELECT org, extract_date, repo_name, sha, raw_date, commit_timestamp,
       CASE WHEN raw_date IS NULL THEN 'missing'
            WHEN commit_timestamp IS NULL THEN 'unreadable'
            WHEN activity_date > extract_date THEN 'future'
            WHEN activity_date < extract_date - 30 THEN 'before_window' END AS reason
FROM snapshot_commits WHERE reason IS NOT NULL
