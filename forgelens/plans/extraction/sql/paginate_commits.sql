SELECT org, extract_date, repo_name, sha, (skipped // 100 + 1)::INT AS page, (skipped % 100 + 1)::INT AS page_position,
       printf('page=%03d.json', page) AS file_name
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY org, extract_date, repo_name ORDER BY commit_timestamp DESC NULLS LAST, sha) - 1 AS skipped
    FROM snapshot_commits)
