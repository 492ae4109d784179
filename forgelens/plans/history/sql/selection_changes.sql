WITH steps AS (
    SELECT *, lag(extract_date) OVER (PARTITION BY org ORDER BY extract_date) AS previous_date
    FROM (SELECT DISTINCT org, extract_date FROM raw_repos) QUALIFY previous_date IS NOT NULL
),
newer AS (SELECT steps.*, repo_id, activity_rank FROM steps JOIN selected_repos USING (org, extract_date)),
older AS (
    SELECT steps.*, repo_id, activity_rank AS previous_rank
    FROM steps JOIN selected_repos AS repo ON repo.org = steps.org AND repo.extract_date = previous_date
)
SELECT org, extract_date, repo_id, previous_date, previous_rank, activity_rank,
       CASE WHEN previous_rank IS NULL THEN 'entered'
            WHEN activity_rank IS NOT NULL THEN 'stayed'
            WHEN repo_name IS NULL THEN 'removed'
            WHEN NOT archived AND NOT disabled THEN 'outranked'
            ELSE 'inactive' END AS movement
FROM (SELECT * FROM newer FULL JOIN older USING (org, extract_date, previous_date, repo_id))
LEFT JOIN latest_repos USING (org, extract_date, repo_id)
