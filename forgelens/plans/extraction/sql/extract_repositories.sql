SELECT org, extract_date, (place - 1) // 100 + 1 AS page, (place - 1) % 100 + 1 AS page_position,
       id AS repo_id, name AS repo_name, pushed_at
FROM landed_repos
