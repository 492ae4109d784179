SELECT path AS source_file, org, extract_date, repo_name,
       unnest(from_json(record, '{"sha": "VARCHAR",
           "commit": {"author": {"name": "VARCHAR", "email": "VARCHAR", "date": "VARCHAR"}, "message": "VARCHAR"},
           "author": {"login": "VARCHAR", "id": "BIGINT"}}')),
       list_position
FROM page_records WHERE source = 'commits'
