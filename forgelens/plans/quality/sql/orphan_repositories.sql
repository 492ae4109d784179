WITH fetched AS (
    SELECT org, extract_date, repo_name, count(sha) AS commit_count, count(list_position) AS contributor_records
    FROM (SELECT * FROM snapshot_commits UNION ALL BY NAME SELECT * FROM contributor_records) GROUP BY ALL
)
SELECT org, extract_date, repo_name,
       CASE WHEN (org, extract_date, repo_name) NOT IN (SELECT (org, extract_date, repo_name) FROM repo_records)
                THEN 'unlisted'
            WHEN (org, extract_date, repo_name) IN (SELECT (org, extract_date, repo_name) FROM active_repos)
                THEN 'over_limit'
            ELSE 'inactive' END AS reason,
       commit_count, contributor_records
FROM fetched ANTI JOIN selected_repos USING (org, extract_date, repo_name)
