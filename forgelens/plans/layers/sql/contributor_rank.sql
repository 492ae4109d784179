SELECT org, extract_date, repo_name, author_login, count(*) AS total_commits,
       row_number() OVER (
           PARTITION BY org, extract_date, repo_name ORDER BY count(*) DESC, author_login)::INT AS contributor_rank
FROM snapshot_commits WHERE author_login IS NOT NULL GROUP BY org, extract_date, repo_name, author_login
