WITH active AS (
    SELECT *, min(activity_week) OVER (PARTITION BY org, repo_name, author_login) AS first_week
    FROM (SELECT DISTINCT org, repo_name, author_login, activity_week, last_day FROM span_history)
    WHERE author_login IS NOT NULL
),
carried AS (
    SELECT org, repo_name, author_login, active.activity_week + INTERVAL 7 DAYS AS activity_week, true AS was_active
    FROM active WHERE active.activity_week + INTERVAL 7 DAYS <= last_day
)
SELECT org, repo_name, activity_week, count(first_week) AS active_count,
       count(*) FILTER (first_week = activity_week) AS new_count,
       count(first_week) FILTER (was_active) AS retained_count,
       active_count - new_count - retained_count AS resumed_count,
       count(*) FILTER (first_week IS NULL) AS lapsed_count
FROM (SELECT * FROM active FULL JOIN carried USING (org, repo_name, author_login, activity_week))
GROUP BY org, repo_name, activity_week
