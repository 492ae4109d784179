WITH entries AS (
    SELECT org, extract_date, 'repo_activity' AS report, repo_name AS label, count(*) AS amount
    FROM snapshot_commits GROUP BY ALL
    UNION ALL
    SELECT org, extract_date, 'contributor_counts', repo_name, count(*) FROM snapshot_contributors GROUP BY ALL
    UNION ALL
    SELECT org, extract_date, 'language_distribution', coalesce(language, 'Unknown'), count(*)
    FROM selected_repos GROUP BY org, extract_date, language
    UNION ALL
    SELECT org, extract_date, 'popularity_vs_activity', repo_name, stargazers_count FROM selected_repos
)
SELECT org, extract_date, report,
       row_number() OVER (PARTITION BY org, extract_date, report ORDER BY amount DESC NULLS LAST, label)::INT AS line,
       label, amount
FROM entries QUALIFY line <= 20
