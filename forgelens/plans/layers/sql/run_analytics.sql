WITH versions AS (
    SELECT org, extract_date, record, (record->>'id')::BIGINT AS repo_id,
           TRY_CAST(record->>'pushed_at' AS TIMESTAMPTZ) AS pushed_at
    FROM page_records WHERE source = 'repos'
    QUALIFY row_number() OVER (
        PARTITION BY org, extract_date, repo_id ORDER BY pushed_at DESC NULLS LAST, page, page_position) = 1
),
repositories AS (
    SELECT org, extract_date, record->>'language' AS language FROM versions
    WHERE (record->>'archived') = 'false' AND (record->>'disabled') = 'false'
    QUALIFY row_number() OVER (
        PARTITION BY org, extract_date ORDER BY pushed_at DESC NULLS LAST, record->>'name', repo_id) <= 200
),
commits AS (
    SELECT org, extract_date, repo_name, record->>'sha' AS sha, record->>'$.author.login' AS login,
           make_timestamp(epoch_us(TRY_CAST(record->>'$.commit.author.date' AS TIMESTAMPTZ))) AS written
    FROM page_records WHERE source = 'commits'
),
contributors AS (
    SELECT org, extract_date, repo_name, record->>'login' AS login,
           CASE WHEN login IS NULL THEN [coalesce(record->>'name', 'unknown'), record->>'contributions'] END AS stand_in
    FROM page_records WHERE source = 'contributors'
),
counts AS (
    SELECT org, extract_date, count(*) AS repositories, count(*) AS popularity_vs_activity,
           count(DISTINCT [language]) AS language_distribution
    FROM repositories GROUP BY ALL
    UNION ALL BY NAME
    SELECT org, extract_date, count(DISTINCT (repo_name, sha)) AS commits, count(DISTINCT repo_name) AS repo_activity,
           count(DISTINCT (repo_name, date_trunc('week', written))) AS weekly_trends,
           count(DISTINCT (repo_name, date_trunc('month', written))) AS monthly_trends,
           count(DISTINCT (repo_name, login, date_trunc('week', written))) FILTER (login IS NOT NULL)
               AS contributor_behavior
    FROM commits GROUP BY ALL
    UNION ALL BY NAME
    SELECT org, extract_date, count(DISTINCT (repo_name, login, stand_in)) AS contributors,
           count(DISTINCT repo_name) AS contributor_counts
    FROM contributors GROUP BY ALL
    UNION ALL BY NAME
    SELECT org, extract_date FROM placed_pages WHERE items IS NOT NULL
)
SELECT org, extract_date, dataset, coalesce(sum(amount), 0)::BIGINT AS row_count
FROM counts UNPIVOT INCLUDE NULLS (amount FOR dataset IN (COLUMNS(* EXCLUDE (org, extract_date))))
GROUP BY ALL
