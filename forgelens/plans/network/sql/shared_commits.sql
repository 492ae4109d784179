WITH commits AS (SELECT org, repo_name, sha, count(*) OVER (PARTITION BY org, repo_name) AS size FROM history)
SELECT a.org AS org_a, a.repo_name AS repo_a, b.org AS org_b, b.repo_name AS repo_b, a.size AS commits_a,
       b.size AS commits_b, count(*) AS shared_count, count(*) / least(a.size, b.size) AS containment
FROM commits AS a JOIN commits AS b USING (sha)
WHERE (a.org, a.repo_name) < (b.org, b.repo_name)
GROUP BY org_a, repo_a, org_b, repo_b, commits_a, commits_b
