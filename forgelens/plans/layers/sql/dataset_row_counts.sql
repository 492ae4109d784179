WITH counts AS (
    SELECT org, extract_date, count(*) AS repositories, count(*) AS popularity_vs_activity,
           count(DISTINCT [language]) AS language_distribution
    FROM selected_repos GROUP BY ALL
    UNION ALL BY NAME
    SELECT org, extract_date, count(*) AS commits, count(DISTINCT repo_name) AS repo_activity,
           count(DISTINCT (repo_name, activity_week)) AS weekly_trends,
           count(DISTINCT (repo_name, activity_month)) AS monthly_trends,
           count(DISTINCT (repo_name, author_login, activity_week)) FILTER (author_login IS NOT NULL)
               AS contributor_behavior
    FROM snapshot_commits GROUP BY ALL
    UNION ALL BY NAME
    SELECT org, extract_date, count(*) AS contributors, count(DISTINCT repo_name) AS contributor_counts
    FROM snapshot_contributors GROUP BY ALL
    UNION ALL BY NAME
    SELECT org, extract_date FROM raw_repos
)
SELECT org, extract_date, dataset, coalesce(sum(amount), 0)::BIGINT AS row_count
FROM counts UNPIVOT INCLUDE NULLS (amount FOR dataset IN (COLUMNS(* EXCLUDE (org, extract_date))))
GROUP BY ALL
