SELECT path AS source_file, org, extract_date, (record->>'id')::BIGINT AS id, record->>'name' AS name,
       record->>'full_name' AS full_name, record->>'language' AS language,
       (record->>'stargazers_count')::BIGINT AS stargazers_count, (record->>'forks_count')::BIGINT AS forks_count,
       (record->>'open_issues_count')::BIGINT AS open_issues_count,
       (record->>'archived')::BOOLEAN AS archived, (record->>'disabled')::BOOLEAN AS disabled,
       record->>'created_at' AS created_at, record->>'updated_at' AS updated_at, record->>'pushed_at' AS pushed_at
FROM page_records WHERE source = 'repos'
