WITH windows AS (
    SELECT org, repo_name, since, make_timestamp(epoch_us(started_at)) AS until
    FROM commit_lists JOIN latest_runs USING (org, extract_date, since) WHERE since <= until
),
gaps AS (
    SELECT org, repo_name, closing.until AS gap_start, min(later.since) AS gap_end
    FROM windows AS closing JOIN windows AS later USING (org, repo_name)
    WHERE later.until > closing.until GROUP BY ALL HAVING gap_start < gap_end
)
SELECT *, (epoch(gap_end) - floor(epoch(gap_start))) / 86400 AS gap_days FROM gaps
