WITH days AS (SELECT org, repo_name, activity_date, first_day, count(*) AS commit_count FROM span_history GROUP BY ALL),
compared AS (
    SELECT day.*, coalesce(sum(earlier.commit_count), 0) AS earlier_commits
    FROM days AS day LEFT JOIN days AS earlier
        ON earlier.org = day.org AND earlier.repo_name = day.repo_name
        AND day.activity_date - earlier.activity_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT org, repo_name, activity_date, commit_count, earlier_commits / 28 AS baseline
FROM compared WHERE activity_date - 28 >= first_day AND commit_count >= 5 AND commit_count * 28 >= 5 * earlier_commits
