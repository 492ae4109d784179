WITH all_weeks AS (
    SELECT org, repo_name,
           unnest(generate_series(date_trunc('week', first_day), last_day, INTERVAL 7 DAYS)) AS activity_week
    FROM (SELECT DISTINCT org, repo_name FROM history) JOIN spans USING (org)
),
weeks AS (
    SELECT org, repo_name, activity_week, count(sha) AS commit_count
    FROM all_weeks LEFT JOIN span_history USING (org, repo_name, activity_week) GROUP BY ALL
)
SELECT *, commit_count - lag(commit_count) OVER over_time AS weekly_change,
       avg(commit_count) OVER (over_time ROWS 3 PRECEDING) AS moving_average,
       (sum(commit_count) OVER over_time)::BIGINT AS running_total
FROM weeks
WINDOW over_time AS (PARTITION BY org, repo_name ORDER BY activity_week)
