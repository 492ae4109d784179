SELECT org, extract_date, list_position, (place - 1) // 100 + 1 AS page, (place - 1) % 100 + 1 AS page_position
FROM landed_repos
