WITH labelled AS (
    SELECT org, repo_name, activity_month, coalesce(language, 'Unknown') AS language
    FROM history LEFT JOIN repo_records AS repo USING (org, repo_name)
    WHERE activity_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY org, repo_name, sha
        ORDER BY repo.extract_date > activity_date, abs(repo.extract_date - activity_date), repo_id DESC, list_position
    ) = 1
)
SELECT activity_month, language, count(*) AS commit_count, count(DISTINCT (org, repo_name)) AS repository_count,
       count(*) / sum(count(*)) OVER (PARTITION BY activity_month) AS commit_share
FROM labelled GROUP BY activity_month, language
