WITH commits AS (SELECT * FROM span_history WHERE NOT ends_with(author_login, '[bot]')),
members AS (
    SELECT *, count(*) OVER (PARTITION BY org, cohort_week) AS cohort_size
    FROM (SELECT org, author_login, min(activity_week) AS cohort_week FROM commits GROUP BY ALL)
)
SELECT org, cohort_week, (date_diff('day', cohort_week, activity_week) // 7)::INT AS weeks_since, cohort_size,
       count(DISTINCT author_login) AS active_authors, active_authors / cohort_size AS retention
FROM commits JOIN members USING (org, author_login) GROUP BY org, cohort_week, weeks_since, cohort_size
