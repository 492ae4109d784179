WITH paged AS (
    SELECT *, (row_number() OVER (
        PARTITION BY org, extract_date, repo_name ORDER BY list_position) - 1) // 100 AS skipped
    FROM contributor_lists LEFT JOIN contributor_records USING (org, extract_date, repo_name)
)
SELECT org, extract_date, repo_name, (skipped + 1)::INT AS page, count(list_position) AS item_count,
       count(*) FILTER (type = 'Anonymous') AS anonymous_count
FROM paged GROUP BY ALL
