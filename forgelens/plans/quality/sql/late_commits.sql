WITH first_records AS (
    SELECT * FROM snapshot_commits QUALIFY extract_date = min(extract_date) OVER (PARTITION BY org, repo_name, sha)
),
fetches AS (SELECT DISTINCT org, repo_name, extract_date AS fetched_on FROM commit_records)
SELECT org, repo_name, sha, commit_timestamp, extract_date AS first_seen, count(*) AS missed_snapshots,
       (extract_date - activity_date)::INT AS days_late
FROM first_records JOIN fetches USING (org, repo_name)
WHERE activity_date < fetched_on AND fetched_on < extract_date GROUP BY ALL
