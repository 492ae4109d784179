WITH authors AS (
    SELECT org, extract_date, repo_name, author_login, count(*) AS commits
    FROM snapshot_commits WHERE NOT ends_with(author_login, '[bot]') GROUP BY ALL
),
ranked AS (
    SELECT *, (sum(commits) OVER repo)::BIGINT AS commit_count, list(commits) OVER repo AS everyone,
           sum(commits) OVER (repo ORDER BY commits DESC, author_login) - commits AS ahead
    FROM authors WINDOW repo AS (PARTITION BY org, extract_date, repo_name)
)
SELECT org, extract_date, repo_name, count(*) AS author_count, commit_count,
       count(*) FILTER (2 * ahead < commit_count) AS bus_factor,
       sum((commits / commit_count) ** 2) AS concentration_index,
       sum(list_sum([abs(other - commits) FOR other IN everyone])) / 2 / (author_count * commit_count) AS gini
FROM ranked GROUP BY org, extract_date, repo_name, commit_count
