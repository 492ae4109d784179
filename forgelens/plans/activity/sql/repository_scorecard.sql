WITH activity AS (
    SELECT org, extract_date, repo_name, count(*) AS commits,
           count(*) FILTER (ends_with(author_login, '[bot]')) AS bots,
           count(DISTINCT author_login) AS authors,
           list_max(map_values(histogram(author_login))) / count(author_login) AS top_author_share
    FROM snapshot_commits GROUP BY ALL
),
community AS (SELECT org, extract_date, repo_name, count(*) AS people FROM snapshot_contributors GROUP BY ALL)
SELECT org, extract_date, repo_id, repo_name, stargazers_count, coalesce(commits, 0) AS commit_count_30d,
       coalesce(bots, 0) AS bot_commits, coalesce(authors, 0) AS active_authors, top_author_share,
       coalesce(people, 0) AS contributor_count_snapshot
FROM selected_repos
LEFT JOIN activity USING (org, extract_date, repo_name)
LEFT JOIN community USING (org, extract_date, repo_name)
