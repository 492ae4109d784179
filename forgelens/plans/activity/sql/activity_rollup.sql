SELECT CASE grouping(org, repo_name, activity_month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'repo' WHEN 3 THEN 'org' ELSE 'all' END AS level,
       org, repo_name, activity_month, count(*) AS commit_count, count(DISTINCT author_login) AS author_count,
       count(*) FILTER (author_login IS NULL) AS unattributed_count
FROM history GROUP BY ROLLUP (org, repo_name, activity_month) HAVING commit_count > 0
