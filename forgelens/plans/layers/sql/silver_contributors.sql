SELECT org, extract_date AS snapshot_date, repo_name, login AS contributor_login, id AS contributor_id,
       name AS contributor_name, contributions, type, login IS NULL AS is_anonymous, repo_id
FROM snapshot_contributors LEFT JOIN selected_ids USING (org, extract_date, repo_name)
