SELECT path, org, extract_date, source, repo_name, page, len(items) AS item_count, strlen(body) AS size_bytes
FROM zone_pages
