SELECT org, author_login,
       row_number() OVER (PARTITION BY org ORDER BY commit_count DESC, author_login)::INT AS author_rank,
       commit_count, repo_count, main_repo
FROM (SELECT org, author_login, count(DISTINCT sha) AS commit_count FROM people_history GROUP BY ALL)
JOIN (
    SELECT org, author_login, count(*) AS repo_count, first(repo_name ORDER BY commits DESC, repo_name) AS main_repo
    FROM authorship GROUP BY ALL) USING (org, author_login)
QUALIFY author_rank <= 20
