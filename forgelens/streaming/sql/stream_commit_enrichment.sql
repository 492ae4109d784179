WITH owners AS (
    SELECT * FROM repo_records WHERE NOT archived AND NOT disabled
    QUALIFY row_number() OVER (PARTITION BY org, extract_date, repo_name ORDER BY repo_id DESC, list_position) = 1
)
SELECT org, extract_date, repo_name, sha, repo_id, language
FROM snapshot_commits LEFT JOIN owners USING (org, extract_date, repo_name)
