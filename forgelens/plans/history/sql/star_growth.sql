WITH growth AS (
    SELECT org, extract_date, repo_id, repo_name, lag(extract_date) OVER over_time AS previous_date,
           stargazers_count - lag(stargazers_count) OVER over_time AS star_change,
           forks_count - lag(forks_count) OVER over_time AS fork_change,
           open_issues_count - lag(open_issues_count) OVER over_time AS issue_change,
           star_change / (extract_date - previous_date) AS stars_per_day
    FROM latest_repos
    WINDOW over_time AS (PARTITION BY org, repo_id ORDER BY extract_date)
)
SELECT *, row_number() OVER (
    PARTITION BY org, extract_date ORDER BY stars_per_day DESC NULLS LAST, repo_id)::INT AS trending_rank
FROM growth WHERE previous_date IS NOT NULL
