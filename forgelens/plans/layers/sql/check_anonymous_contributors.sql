SELECT org, extract_date, count(*) FILTER (login IS NULL) AS anonymous_contributors
FROM snapshot_contributors GROUP BY ALL
