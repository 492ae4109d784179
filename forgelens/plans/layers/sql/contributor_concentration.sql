SELECT *, row_number() OVER (repo ORDER BY total_commits DESC, author_login)::INT AS contributor_rank,
       (sum(total_commits) OVER repo)::BIGINT AS repo_commit_total,
       total_commits / repo_commit_total AS contribution_share
FROM (
    SELECT org, extract_date, repo_name, author_login, count(*) AS total_commits
    FROM snapshot_commits WHERE author_login IS NOT NULL GROUP BY ALL)
WINDOW repo AS (PARTITION BY org, extract_date, repo_name)
