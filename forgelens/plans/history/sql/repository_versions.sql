WITH changes AS (
    SELECT * FROM latest_repos
    QUALIFY (repo_name, language, archived, disabled) IS DISTINCT FROM
        lag((repo_name, language, archived, disabled)) OVER (PARTITION BY org, repo_id ORDER BY extract_date)
)
SELECT org, repo_id, (row_number() OVER over_time)::INT AS version, repo_name, language, archived, disabled,
       extract_date AS valid_from, lead(extract_date) OVER over_time AS valid_to
FROM changes
WINDOW over_time AS (PARTITION BY org, repo_id ORDER BY extract_date)
