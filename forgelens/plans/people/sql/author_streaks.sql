WITH RECURSIVE weeks AS (
    SELECT org, author_login, activity_week, min(last_day - activity_date) AS idle_days
    FROM span_history WHERE NOT ends_with(author_login, '[bot]') GROUP BY ALL
),
streaks AS (
    SELECT org, author_login, activity_week AS start, 1::BIGINT AS length FROM weeks
    UNION ALL
    SELECT org, author_login, start, length + 1 FROM streaks JOIN weeks USING (org, author_login)
    WHERE date_diff('day', start, activity_week) = 7 * length
)
SELECT org, author_login, active_weeks, length AS longest_streak, start AS streak_start, idle_days
FROM streaks JOIN (
    SELECT org, author_login, count(*) AS active_weeks, min(idle_days)::INT AS idle_days FROM weeks GROUP BY ALL
) USING (org, author_login)
QUALIFY row_number() OVER (PARTITION BY org, author_login ORDER BY length DESC, start) = 1
