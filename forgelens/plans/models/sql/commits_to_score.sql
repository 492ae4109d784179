SELECT org, repo_name, sha, ends_with(author_login, '[bot]') AS is_bot
FROM history WHERE author_login IS NULL OR regexp_matches(sha, '^[0-3]')
