WITH fetches AS (SELECT DISTINCT org, repo_name, extract_date AS fetched_on FROM commit_records)
SELECT org, repo_name, sha, author_login, commit_timestamp, extract_date AS last_seen, min(fetched_on) AS missing_from
FROM history JOIN fetches USING (org, repo_name)
WHERE fetched_on > extract_date AND activity_date <= extract_date
GROUP BY ALL HAVING commit_timestamp::DATE > missing_from - 30
