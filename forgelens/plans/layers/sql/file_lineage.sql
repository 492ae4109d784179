SELECT path AS source_file, org, extract_date, repo_name, list_position FROM page_records
