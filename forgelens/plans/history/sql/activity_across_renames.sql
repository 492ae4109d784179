WITH resolved AS (
    SELECT fetched.*, repo.repo_id
    FROM (SELECT DISTINCT org, extract_date, repo_name FROM commit_records) AS fetched
    LEFT JOIN repo_records AS repo
        ON repo.org = fetched.org AND lower(repo.repo_name) = lower(fetched.repo_name)
        AND repo.extract_date <= fetched.extract_date
    QUALIFY row_number() OVER (
        PARTITION BY fetched.org, fetched.extract_date, fetched.repo_name
        ORDER BY repo.extract_date DESC, repo.repo_id DESC) = 1
)
SELECT org, repo_id, first(repo_name ORDER BY extract_date DESC, repo_name) AS latest_name,
       count(DISTINCT repo_name) AS name_count, count(DISTINCT sha) AS commit_count
FROM commit_records JOIN resolved USING (org, extract_date, repo_name) GROUP BY ALL
