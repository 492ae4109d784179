SELECT path, page_position, org, extract_date, source, repo_name, page, record FROM page_records
