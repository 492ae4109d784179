SELECT path, len(items) AS item_count, strlen(body) AS size_bytes FROM zone_pages
