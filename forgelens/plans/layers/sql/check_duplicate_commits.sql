SELECT org, extract_date, count(*) FILTER (copies > 1) AS raw_duplicate_commits, 0::BIGINT AS duplicate_commits
FROM (SELECT org, extract_date, count(*) AS copies FROM commit_records GROUP BY org, extract_date, repo_name, sha)
GROUP BY org, extract_date
