SELECT org, extract_date, repo_name, coalesce(sum(len(items)), 0)::BIGINT AS item_count,
       coalesce(sum(len([item FOR item IN items IF (item->>'type') = 'Anonymous'])), 0)::BIGINT AS anonymous_count
FROM placed_pages WHERE source = 'contributors' GROUP BY ALL
