SELECT org, extract_date, coalesce(language, 'Unknown') AS language, count(*) AS repository_count
FROM selected_repos GROUP BY org, extract_date, selected_repos.language
