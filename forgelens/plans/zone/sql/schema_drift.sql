WITH RECURSIVE fields AS (
    SELECT source, extract_date, NULL::VARCHAR AS field, record AS content FROM page_records
    UNION ALL
    SELECT source, extract_date, concat_ws('.', field, member.key), member.value
    FROM fields, json_each(content) AS member WHERE json_type(content) = 'OBJECT'
),
totals AS (SELECT source, count(*) AS records FROM page_records GROUP BY source)
SELECT source, field,
       CASE coalesce(json_type(content), 'NULL')
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
           WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(*) AS record_count, count(*) / any_value(records) AS record_share,
       min(extract_date) AS first_seen, max(extract_date) AS last_seen
FROM fields JOIN totals USING (source) WHERE field IS NOT NULL GROUP BY ALL
