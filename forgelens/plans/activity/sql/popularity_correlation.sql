WITH observations AS (
    SELECT org, stargazers_count AS stars, count(*) AS commits
    FROM selected_repos JOIN snapshot_commits USING (org, extract_date, repo_name)
    WHERE stargazers_count IS NOT NULL GROUP BY org, extract_date, repo_id, stargazers_count
),
ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY org ORDER BY stars) + (count(*) OVER (PARTITION BY org, stars) - 1) / 2 AS x,
           rank() OVER (PARTITION BY org ORDER BY commits) + (count(*) OVER (PARTITION BY org, commits) - 1) / 2 AS y
    FROM (SELECT * FROM observations UNION ALL SELECT NULL, stars, commits FROM observations)
)
SELECT org, count(*) AS observation_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(stars, commits) END AS pearson,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS spearman
FROM ranked GROUP BY org
