SELECT org, extract_date, repo_name, (skipped // 100 + 1)::INT AS page, least(item_count - skipped, 100) AS item_count,
       strftime(since, '%Y-%m-%dT%H:%M:%SZ') AS since
FROM (SELECT *, unnest(range(0, greatest(item_count, 1), 100)) AS skipped FROM landed_commit_counts)
