WITH raw AS (
    SELECT org, extract_date, repo_name, count(*) AS raw_records, count(*) FILTER (type = 'Anonymous') AS raw_anonymous,
           count(*) FILTER ((type IS NOT DISTINCT FROM 'Anonymous') <> (login IS NULL)) AS mismatched_records
    FROM contributor_records GROUP BY ALL
),
clean AS (
    SELECT org, extract_date, repo_name, count(*) AS clean_contributors,
           count(*) FILTER (login IS NULL) AS clean_anonymous
    FROM snapshot_contributors GROUP BY ALL
)
SELECT *, clean_anonymous / clean_contributors AS anonymous_share
FROM raw JOIN clean USING (org, extract_date, repo_name)
