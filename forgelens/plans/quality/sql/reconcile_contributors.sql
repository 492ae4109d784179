WITH recent AS (
    SELECT org, extract_date, repo_name, author_login AS login, count(*) AS commits FROM snapshot_commits GROUP BY ALL
)
SELECT org, extract_date, repo_name, login, contributions, coalesce(commits, 0) AS recent_commits,
       CASE WHEN list_position IS NULL THEN 'unlisted'
            WHEN commits IS NULL THEN 'dormant'
            WHEN contributions < commits THEN 'undercounted'
            ELSE 'active' END AS status
FROM snapshot_contributors FULL JOIN recent USING (org, extract_date, repo_name, login)
WHERE login IS NOT NULL
