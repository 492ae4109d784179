SELECT path AS source_file, org, extract_date, repo_name, record->>'sha' AS sha,
       record->>'$.author.login' AS author_login, (record->>'$.author.id')::BIGINT AS author_id,
       record->>'$.commit.author.name' AS commit_author_name,
       record->>'$.commit.author.email' AS commit_author_email,
       record->>'$.commit.author.date' AS commit_author_date, record->>'$.commit.message' AS message
FROM page_records WHERE source = 'commits'
