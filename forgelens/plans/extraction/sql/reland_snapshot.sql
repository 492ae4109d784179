WITH attempts AS (
    SELECT org, extract_date, max(run_id) AS run_id, count(*) AS run_count FROM extraction_runs GROUP BY ALL
)
SELECT org, extract_date, run_id, run_count, count(repo_name) AS repo_count,
       coalesce(sum(greatest((item_count + 99) // 100, 1)) FILTER (repo_name IS NOT NULL), 0)::BIGINT AS page_count,
       coalesce(sum(item_count), 0)::BIGINT AS item_count
FROM attempts LEFT JOIN landed_commit_counts USING (org, extract_date) GROUP BY ALL
