WITH pages AS (
    SELECT org, extract_date, count(*) FILTER (items IS NULL) AS broken_pages,
           coalesce(sum(len(items)) FILTER (source = 'repos'), 0)::BIGINT AS bronze_repos,
           coalesce(sum(len(items)) FILTER (source = 'commits'), 0)::BIGINT AS bronze_commits,
           coalesce(sum(len(items)) FILTER (source = 'contributors'), 0)::BIGINT AS bronze_contributors
    FROM placed_pages GROUP BY ALL
),
commits AS (
    SELECT org, extract_date, repo_name, record->>'sha' AS sha,
           count(TRY_CAST(record->>'$.commit.author.date' AS TIMESTAMPTZ)) AS dated_records
    FROM page_records WHERE source = 'commits' GROUP BY ALL
),
counts AS (
    SELECT pages.*, count(dated_records) AS silver_commits, count(*) FILTER (dated_records = 0) AS undated_commits
    FROM pages LEFT JOIN commits USING (org, extract_date) GROUP BY ALL
),
verdicts AS (
    SELECT *, least(bronze_repos, bronze_commits, bronze_contributors) > 0
              AND broken_pages = 0 AND undated_commits = 0 AS passed
    FROM counts
)
SELECT *, passed AND extract_date = max(extract_date) FILTER (passed) OVER (PARTITION BY org) AS is_current
FROM verdicts
