WITH mentions AS (
    SELECT org, repo_name, author_login, commit_timestamp,
           unnest(list_distinct(regexp_extract_all(message, '(?:\B#|\b[A-Z]{2,}-)\d+\b'))) AS reference
    FROM history
)
SELECT org, repo_name, reference, count(*) AS commit_count, count(DISTINCT author_login) AS author_count,
       min(commit_timestamp) AS first_commit_at, max(commit_timestamp) AS last_commit_at
FROM mentions GROUP BY ALL
