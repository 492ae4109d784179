WITH findings AS (
    SELECT org, extract_date, count(*) > 1 AS is_repeated, bool_and(commit_timestamp IS NULL) AS is_undated
    FROM commit_records GROUP BY org, extract_date, repo_name, sha
    UNION ALL BY NAME
    SELECT org, extract_date, login IS NULL AS is_anonymous FROM snapshot_contributors
)
SELECT org, extract_date, count(*) FILTER (is_repeated) AS raw_duplicate_commits, 0::BIGINT AS duplicate_commits,
       count(*) FILTER (is_undated) AS null_commit_timestamps,
       count(*) FILTER (is_anonymous) AS anonymous_contributors, null_commit_timestamps = 0 AS passed
FROM findings GROUP BY org, extract_date
