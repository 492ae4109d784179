SELECT path AS source_file, org, extract_date, repo_name,
       unnest(from_json(record,
           '{"login": "VARCHAR", "id": "BIGINT", "name": "VARCHAR", "contributions": "BIGINT", "type": "VARCHAR"}')),
       list_position
FROM page_records WHERE source = 'contributors'
