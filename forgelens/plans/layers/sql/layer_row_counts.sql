WITH counted AS (
    SELECT org, extract_date, 'repositories' AS dataset, 'bronze' AS layer FROM raw_repos
    UNION ALL SELECT org, extract_date, 'commits', 'bronze' FROM raw_commits
    UNION ALL SELECT org, extract_date, 'contributors', 'bronze' FROM raw_contributors
    UNION ALL SELECT org, extract_date, 'repositories', 'silver' FROM selected_repos
    UNION ALL SELECT org, extract_date, 'commits', 'silver' FROM snapshot_commits
    UNION ALL SELECT org, extract_date, 'contributors', 'silver' FROM snapshot_contributors
),
expected AS (
    SELECT org, extract_date, unnest(['repositories', 'commits', 'contributors']) AS dataset
    FROM (SELECT DISTINCT org, extract_date FROM counted)
)
SELECT org, extract_date, dataset, count(*) FILTER (layer = 'bronze') AS bronze_rows,
       count(*) FILTER (layer = 'silver') AS silver_rows
FROM expected LEFT JOIN counted USING (org, extract_date, dataset) GROUP BY ALL
