SELECT org, repo_name, sha, count(*) AS record_count, count(DISTINCT extract_date) AS snapshot_count,
       record_count - snapshot_count AS paging_repeats, count(DISTINCT [author_login]) > 1 AS account_changed
FROM commit_records GROUP BY org, repo_name, sha HAVING record_count > 1
