-- Views that the SQL statements of the queries share, in DuckDB's dialect. Times are UTC.
WITH commit_records AS (
    SELECT org, extract_date, repo AS repo_name, sha,
           author.login AS author_login, author.id AS author_id,
           commit.author.name AS commit_author_name, commit.author.email AS commit_author_email,
           commit.author.date AS raw_date, commit.message AS message,
           make_timestamp(epoch_us(TRY_CAST(commit.author.date AS TIMESTAMPTZ))) AS commit_timestamp,
           commit_timestamp::DATE AS activity_date,
           date_trunc('week', commit_timestamp)::TIMESTAMP AS activity_week,
           date_trunc('month', commit_timestamp)::TIMESTAMP AS activity_month
    FROM raw_commits
),
snapshot_commits AS (SELECT DISTINCT * FROM commit_records),
history AS (
    SELECT * FROM commit_records
    QUALIFY row_number() OVER (PARTITION BY org, repo_name, sha ORDER BY extract_date DESC) = 1
),
people_history AS (SELECT * FROM history WHERE NOT ends_with(author_login, '[bot]')),
authorship AS (SELECT org, repo_name, author_login, count(*) AS commits FROM people_history GROUP BY ALL),
spans AS (
    SELECT org, min(extract_date) - 30 AS first_day, max(extract_date) AS last_day FROM raw_commits GROUP BY org
),
span_history AS (SELECT * FROM history JOIN spans USING (org) WHERE activity_date BETWEEN first_day AND last_day),
repo_records AS (
    SELECT org, extract_date, id AS repo_id, name AS repo_name, full_name, language,
           stargazers_count, forks_count, open_issues_count, archived, disabled,
           make_timestamp(epoch_us(TRY_CAST(created_at AS TIMESTAMPTZ))) AS created_at,
           make_timestamp(epoch_us(TRY_CAST(updated_at AS TIMESTAMPTZ))) AS updated_at,
           make_timestamp(epoch_us(TRY_CAST(pushed_at AS TIMESTAMPTZ))) AS pushed_at, list_position
    FROM raw_repos
),
latest_repos AS (
    SELECT * FROM repo_records
    QUALIFY row_number() OVER (
        PARTITION BY org, extract_date, repo_id ORDER BY pushed_at DESC NULLS LAST, list_position) = 1
),
active_repos AS (
    SELECT *, row_number() OVER (
        PARTITION BY org, extract_date ORDER BY pushed_at DESC NULLS LAST, repo_name, repo_id)::INT AS activity_rank
    FROM latest_repos WHERE NOT archived AND NOT disabled
),
selected_repos AS (SELECT * FROM active_repos WHERE activity_rank <= 200),
selected_ids AS (SELECT org, extract_date, repo_name, max(repo_id) AS repo_id FROM selected_repos GROUP BY ALL),
contributor_records AS (SELECT * RENAME (repo AS repo_name) FROM raw_contributors),
snapshot_contributors AS (
    SELECT * FROM contributor_records
    QUALIFY row_number() OVER (
        PARTITION BY org, extract_date, repo_name, login,
                     CASE WHEN login IS NULL THEN coalesce(name, 'unknown') END,
                     CASE WHEN login IS NULL THEN contributions END
        ORDER BY list_position) = 1
),
zone_files AS (
    SELECT path, written_at, body, keys.org AS org, TRY_CAST(keys.day AS DATE) AS extract_date,
           keys.source AS source, nullif(keys.repo, '') AS repo_name, TRY_CAST(keys.page AS INT) AS page,
           CASE WHEN json_valid(body) THEN
               CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END END AS items
    FROM (
        SELECT *, regexp_extract(
            path,
            '^org=([^/]+)/extract_date=(\d{4}-\d\d-\d\d)/source=([^/]+)(?:/repo=([^/]+))?/page=(\d+)\.json$',
            ['org', 'day', 'source', 'repo', 'page']) AS keys
        FROM raw_pages)
),
zone_pages AS (SELECT * FROM zone_files WHERE extract_date IS NOT NULL),
placed_pages AS (
    SELECT * FROM zone_pages
    WHERE CASE WHEN repo_name IS NULL THEN source = 'repos' ELSE source IN ('commits', 'contributors') END
),
page_records AS (
    SELECT path, org, extract_date, source, repo_name, page,
           unnest(items) AS record, generate_subscripts(items, 1)::INT AS page_position,
           page * 2147483648 + page_position - 1 AS list_position
    FROM placed_pages
),
latest_runs AS (
    SELECT run_id, org, extract_date, started_at, repo_limit, deep_dive_repos, make_timestamp(
        (floor(epoch(started_at))::BIGINT - coalesce(window_days, 30)::BIGINT * 86400) * 1000000) AS since
    FROM extraction_runs
    QUALIFY row_number() OVER (PARTITION BY org, extract_date ORDER BY run_id DESC) = 1
),
named_repos AS (
    SELECT DISTINCT * FROM (SELECT org, extract_date, since, unnest(deep_dive_repos) AS repo_name FROM latest_runs)
    WHERE repo_name IS NOT NULL
),
commit_lists AS (
    SELECT * FROM named_repos
    UNION
    SELECT org, extract_date, since, repo_name FROM latest_runs JOIN commit_records USING (org, extract_date)
    WHERE deep_dive_repos IS NULL
),
contributor_lists AS (
    SELECT * FROM named_repos
    UNION
    SELECT org, extract_date, since, repo_name FROM latest_runs JOIN contributor_records USING (org, extract_date)
    WHERE deep_dive_repos IS NULL
),
landed_repos AS (
    SELECT raw_repos.*, row_number() OVER (
        PARTITION BY org, extract_date ORDER BY coalesce(pushed_at, '') DESC, list_position)::INT AS place
    FROM raw_repos JOIN latest_runs USING (org, extract_date)
    WHERE archived IS NOT TRUE AND disabled IS NOT TRUE
    QUALIFY place <= coalesce(repo_limit, 200)
),
landed_commits AS (
    SELECT commit_records.* FROM commit_records JOIN commit_lists USING (org, extract_date, repo_name)
    WHERE commit_timestamp >= since
),
landed_contributors AS (
    SELECT contributor_records.* FROM contributor_records JOIN contributor_lists USING (org, extract_date, repo_name)
),
landed_commit_counts AS (
    SELECT org, extract_date, repo_name, since, count(sha) AS item_count
    FROM commit_lists LEFT JOIN landed_commits USING (org, extract_date, repo_name) GROUP BY ALL
)
