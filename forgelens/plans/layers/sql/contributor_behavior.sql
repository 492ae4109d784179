WITH weeks AS (
    SELECT org, extract_date, repo_name, author_login, activity_week, count(*) AS weekly_commit_count
    FROM snapshot_commits WHERE author_login IS NOT NULL GROUP BY ALL
),
authors AS (
    SELECT *, row_number() OVER (repo ORDER BY total_commits DESC, author_login)::INT AS contributor_rank,
           (sum(total_commits) OVER repo)::BIGINT AS repo_commit_total
    FROM (
        SELECT org, extract_date, repo_name, author_login, count(*) AS total_commits,
               min(activity_week) AS first_active_week
        FROM snapshot_commits WHERE author_login IS NOT NULL GROUP BY ALL)
    WINDOW repo AS (PARTITION BY org, extract_date, repo_name)
)
SELECT weeks.*, first_active_week,
       CASE WHEN activity_week = first_active_week THEN 'new' ELSE 'returning' END AS contributor_status,
       contributor_rank, total_commits, repo_commit_total, total_commits / repo_commit_total AS contribution_share
FROM weeks JOIN authors USING (org, extract_date, repo_name, author_login)
