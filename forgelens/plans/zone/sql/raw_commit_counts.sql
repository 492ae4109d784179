SELECT org, extract_date, repo_name, coalesce(sum(len(items)), 0)::BIGINT AS item_count
FROM placed_pages WHERE source = 'commits' GROUP BY ALL
