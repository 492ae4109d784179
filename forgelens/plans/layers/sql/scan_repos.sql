SELECT path AS source_file, org, extract_date,
       unnest(from_json(record, '{"id": "BIGINT", "name": "VARCHAR", "full_name": "VARCHAR", "language": "VARCHAR",
           "stargazers_count": "BIGINT", "forks_count": "BIGINT", "open_issues_count": "BIGINT",
           "archived": "BOOLEAN", "disabled": "BOOLEAN",
           "created_at": "VARCHAR", "updated_at": "VARCHAR", "pushed_at": "VARCHAR"}')),
       list_position
FROM page_records WHERE source = 'repos'
