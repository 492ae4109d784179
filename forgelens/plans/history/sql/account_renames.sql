SELECT *, first(login) OVER (account ORDER BY last_seen DESC, first_seen DESC, login) AS current_login
FROM (
    SELECT id AS contributor_id, login, min(extract_date) AS first_seen, max(extract_date) AS last_seen,
           count(DISTINCT (org, repo)) AS repo_count
    FROM raw_contributors WHERE id IS NOT NULL AND login IS NOT NULL GROUP BY ALL)
WINDOW account AS (PARTITION BY contributor_id)
QUALIFY count(*) OVER account > 1
