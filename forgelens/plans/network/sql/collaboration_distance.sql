WITH RECURSIVE repositories AS (SELECT org, repo_name, count(*) AS commits FROM history GROUP BY ALL),
walks AS (
    (SELECT org, repo_name, 0 AS steps FROM repositories ORDER BY commits DESC, org, repo_name LIMIT 1)
    UNION
    SELECT other.org, other.repo_name, steps + 1
    FROM walks JOIN authorship USING (org, repo_name) JOIN authorship AS other USING (author_login)
    WHERE steps < (SELECT count(*) FROM repositories)
)
SELECT org, repo_name, min(steps) AS distance FROM repositories LEFT JOIN walks USING (org, repo_name) GROUP BY ALL
