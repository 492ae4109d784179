WITH entries AS (
    SELECT org, extract_date, source, CASE WHEN source <> 'repos' THEN repo_name END AS repo_name,
           len(items) AS item_count, items IS NULL AS is_broken,
           len([item FOR item IN items IF (item->>'type') = 'Anonymous']) AS anonymous_count
    FROM zone_pages WHERE source = 'repos' OR path IN (SELECT path FROM placed_pages)
    UNION ALL BY NAME
    SELECT org, extract_date, 'repos' AS source FROM zone_pages
)
SELECT org, extract_date, source, repo_name, coalesce(sum(item_count), 0)::BIGINT AS item_count,
       CASE WHEN source = 'contributors' THEN coalesce(sum(anonymous_count), 0)::BIGINT END AS anonymous_count,
       count(*) FILTER (is_broken) AS broken_pages
FROM entries GROUP BY org, extract_date, source, repo_name
