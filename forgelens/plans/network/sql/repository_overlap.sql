WITH authors AS (SELECT *, count(*) OVER (PARTITION BY org, repo_name) AS size FROM authorship)
SELECT a.org AS org_a, a.repo_name AS repo_a, b.org AS org_b, b.repo_name AS repo_b, count(*) AS shared_authors,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM authors AS a JOIN authors AS b USING (author_login)
WHERE (a.org, a.repo_name) < (b.org, b.repo_name)
GROUP BY org_a, repo_a, org_b, repo_b, a.size, b.size HAVING shared_authors >= 2
