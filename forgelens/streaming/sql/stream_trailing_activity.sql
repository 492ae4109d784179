WITH candidates AS (
    SELECT *, unnest([activity_week + to_days(days) FOR days IN [7, 14, 21, 28, 35]]) AS window_end FROM commit_records
)
SELECT org, repo_name, window_end, window_end - INTERVAL 30 DAYS AS window_start,
       count(DISTINCT sha) AS commit_count_30d
FROM candidates WHERE commit_timestamp >= window_start GROUP BY ALL
