WITH expected AS (
    SELECT org, extract_date, 'repos' AS source, NULL AS repo_name FROM placed_pages
    UNION
    SELECT org, extract_date, unnest(['commits', 'contributors']), repo_name FROM placed_pages WHERE source <> 'repos'
),
folders AS (
    SELECT org, extract_date, source, repo_name, max(page) AS last_page, list(page) AS present,
           coalesce(list(page) FILTER (items IS NOT NULL), []) AS whole
    FROM (SELECT * FROM placed_pages UNION ALL BY NAME SELECT * FROM expected) GROUP BY ALL
)
SELECT org, extract_date, source, repo_name, resume_page, last_page,
       CASE WHEN last_page IS NULL THEN 'absent'
            WHEN list_contains(present, resume_page) THEN 'broken' ELSE 'missing' END AS reason
FROM (
    SELECT *, list_min([n FOR n IN range(1, len(whole) + 2) IF NOT list_contains(whole, n)])::INT AS resume_page
    FROM folders)
WHERE last_page IS NULL OR resume_page <= last_page
