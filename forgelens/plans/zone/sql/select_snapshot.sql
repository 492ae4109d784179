SELECT org, max(extract_date) AS extract_date, arg_max(pages, extract_date) AS page_count, count(*) AS snapshot_count,
       org = (SELECT max(org) FROM zone_pages) AS is_default
FROM (SELECT org, extract_date, count(*) AS pages FROM zone_pages GROUP BY ALL)
GROUP BY org
