SELECT org, extract_date, repo_name, list_position,
       coalesce(login, concat('anonymous:', coalesce(name, 'unknown'), ':', contributions)) AS contributor_key
FROM contributor_records
