WITH openings AS (
    SELECT *, CASE WHEN lag(commit_timestamp) OVER over_time >= commit_timestamp - INTERVAL 60 MINUTES
                   THEN NULL ELSE commit_timestamp END AS opening
    FROM commit_records WHERE author_login IS NOT NULL AND commit_timestamp IS NOT NULL
    WINDOW over_time AS (PARTITION BY org, author_login ORDER BY commit_timestamp)
)
SELECT org, author_login, session_start, max(commit_timestamp) AS session_end, count(DISTINCT sha) AS commit_count,
       count(DISTINCT repo_name) AS repo_count
FROM (
    SELECT *, max(opening) OVER (PARTITION BY org, author_login ORDER BY commit_timestamp) AS session_start
    FROM openings)
GROUP BY ALL
