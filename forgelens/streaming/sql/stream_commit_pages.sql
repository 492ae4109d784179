SELECT DISTINCT ON (org, extract_date, repo_name, sha)
       org, extract_date, repo_name, record->>'sha' AS sha, record->>'$.author.login' AS author_login,
       make_timestamp(epoch_us(TRY_CAST(record->>'$.commit.author.date' AS TIMESTAMPTZ))) AS commit_timestamp,
       record->>'$.commit.message' AS message
FROM page_records WHERE source = 'commits' AND sha IS NOT NULL
