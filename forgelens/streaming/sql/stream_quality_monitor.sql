SELECT org, extract_date, repo_name, count(*) AS record_count, count(DISTINCT sha) AS commit_count,
       count(DISTINCT sha) FILTER (copies > 1) AS duplicate_keys,
       count(DISTINCT sha) FILTER (commit_timestamp IS NULL) AS undated_commits,
       count(DISTINCT sha) FILTER (author_login IS NULL) AS unattributed_commits, undated_commits > 0 AS alert
FROM (SELECT *, count(*) OVER (PARTITION BY org, extract_date, repo_name, sha) AS copies FROM commit_records)
GROUP BY org, extract_date, repo_name
