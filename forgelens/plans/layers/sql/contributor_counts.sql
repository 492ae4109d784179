SELECT org, extract_date, repo_name, count(*) AS contributor_count_snapshot FROM snapshot_contributors GROUP BY ALL
