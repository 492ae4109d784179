SELECT org, repo_name, sha, author_login, author_id, commit_author_email, commit_timestamp, message,
       first_seen, extract_date AS last_seen, snapshot_count
FROM history JOIN (
    SELECT org, repo_name, sha, min(extract_date) AS first_seen, count(DISTINCT extract_date) AS snapshot_count
    FROM commit_records GROUP BY ALL) USING (org, repo_name, sha)
