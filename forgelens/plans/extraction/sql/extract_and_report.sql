WITH versions AS (
    SELECT *, TRY_CAST(pushed_at AS TIMESTAMPTZ) AS pushed FROM landed_repos
    QUALIFY row_number() OVER (PARTITION BY org, extract_date, id ORDER BY pushed DESC NULLS LAST, place) = 1
),
repositories AS (
    SELECT org, extract_date, id AS repo_id, name AS repo_name, stargazers_count, forks_count
    FROM versions WHERE NOT archived AND NOT disabled
    QUALIFY row_number() OVER (PARTITION BY org, extract_date ORDER BY pushed DESC NULLS LAST, name, id) <= 200
)
SELECT repositories.*, count(DISTINCT sha) AS commit_count_30d
FROM repositories LEFT JOIN landed_commits USING (org, extract_date, repo_name) GROUP BY ALL
