WITH logins AS (
    SELECT *, count(*) OVER (PARTITION BY org, repo) AS size
    FROM (SELECT DISTINCT org, repo, login FROM raw_contributors WHERE NOT ends_with(login, '[bot]'))
    QUALIFY size >= 3
)
SELECT a.org AS org_a, a.repo AS repo_a, b.org AS org_b, b.repo AS repo_b, count(*) AS shared_logins,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM logins AS a JOIN logins AS b USING (login)
WHERE (a.org, a.repo) < (b.org, b.repo)
GROUP BY org_a, repo_a, org_b, repo_b, a.size, b.size HAVING jaccard >= 0.5
