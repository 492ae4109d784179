SELECT org, extract_date, count(*) AS record_count, count(DISTINCT author_login) AS authors
FROM commit_records GROUP BY ROLLUP (org, extract_date)
