WITH dates AS (
    SELECT extract_date,
           CASE WHEN row_number() OVER (ORDER BY extract_date) <= count(*) OVER () // 2 THEN 1 ELSE 2 END AS attempt
    FROM (SELECT DISTINCT extract_date FROM raw_commits)
)
SELECT org, extract_date, attempt, count(*) AS commit_count, count(DISTINCT repo_name) AS repo_count,
       count(*) FILTER (commit_timestamp IS NULL) AS undated_count
FROM snapshot_commits JOIN dates USING (extract_date) GROUP BY ALL
