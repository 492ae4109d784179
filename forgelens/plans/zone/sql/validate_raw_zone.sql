SELECT file.path,
       CASE WHEN extract_date IS NULL THEN 'stray'
            WHEN source NOT IN ('repos', 'commits', 'contributors') THEN 'unknown_source'
            WHEN (source = 'repos') <> (repo_name IS NULL) THEN 'misplaced'
            WHEN items IS NULL THEN 'broken'
            WHEN file.written_at < first_page.written_at THEN 'stale'
            WHEN len(items) = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       status NOT IN ('ok', 'empty') AS quarantined
FROM zone_files AS file
LEFT JOIN raw_pages AS first_page ON first_page.path = regexp_replace(file.path, '[^/]*$', 'page=001.json')
