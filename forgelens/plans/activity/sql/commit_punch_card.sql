SELECT *, commit_count / sum(commit_count) OVER (PARTITION BY org, is_bot) AS commit_share
FROM (
    SELECT org, coalesce(ends_with(author_login, '[bot]'), false) AS is_bot, isodow(commit_timestamp)::INT AS weekday,
           hour(commit_timestamp)::INT AS hour_of_day, count(*) AS commit_count
    FROM history WHERE commit_timestamp IS NOT NULL GROUP BY ALL)
