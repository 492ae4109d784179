WITH states AS (SELECT * FROM latest_repos QUALIFY extract_date = max(extract_date) OVER (PARTITION BY org, repo_id))
SELECT org, repo_id,
       row_number() OVER (
           PARTITION BY org ORDER BY pushed_at DESC NULLS LAST, repo_name, repo_id)::INT AS activity_rank,
       repo_name, stargazers_count, pushed_at, extract_date
FROM states WHERE NOT archived AND NOT disabled QUALIFY activity_rank <= 200
