SELECT org, extract_date, 'repos' AS source, NULL::VARCHAR AS repo_name, count(place) AS item_count,
       NULL::BIGINT AS anonymous_count
FROM latest_runs LEFT JOIN landed_repos USING (org, extract_date) GROUP BY org, extract_date
UNION ALL
SELECT org, extract_date, 'commits', repo_name, item_count, NULL FROM landed_commit_counts
UNION ALL
SELECT org, extract_date, 'contributors', repo_name, count(list_position), count(*) FILTER (type = 'Anonymous')
FROM contributor_lists LEFT JOIN contributor_records USING (org, extract_date, repo_name) GROUP BY ALL
