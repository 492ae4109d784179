SELECT org, extract_date, repo_name, list_position, repo_id
FROM contributor_records LEFT JOIN selected_ids USING (org, extract_date, repo_name)
