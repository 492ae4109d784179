SELECT path AS source_file, org, extract_date, repo_name, record->>'login' AS login, (record->>'id')::BIGINT AS id,
       record->>'name' AS name, (record->>'contributions')::BIGINT AS contributions, record->>'type' AS type
FROM page_records WHERE source = 'contributors'
