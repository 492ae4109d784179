SELECT org, extract_date, count(*) FILTER (commit_timestamp IS NULL) AS null_commit_timestamps
FROM snapshot_commits GROUP BY ALL
