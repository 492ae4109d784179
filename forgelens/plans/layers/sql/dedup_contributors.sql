SELECT org, extract_date, repo_name, login AS contributor_login, id AS contributor_id, name AS contributor_name,
       contributions, type, login IS NULL AS is_anonymous
FROM snapshot_contributors
