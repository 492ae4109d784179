WITH steps AS (
    SELECT *, lag(extract_date) OVER (PARTITION BY org, repo_name ORDER BY extract_date) AS previous_date
    FROM (SELECT DISTINCT org, extract_date, repo_name FROM contributor_records) QUALIFY previous_date IS NOT NULL
),
accounts AS (
    SELECT org, extract_date AS listed_on, repo_name, id AS contributor_id, contributions
    FROM contributor_records WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY org, extract_date, repo_name, id ORDER BY list_position) = 1
),
sides AS (SELECT * FROM steps JOIN accounts USING (org, repo_name))
SELECT org, extract_date, repo_name, contributor_id, previous_date,
       CASE WHEN older.listed_on IS NULL THEN 'joined'
            WHEN newer.listed_on IS NULL THEN 'left'
            WHEN older.contributions IS DISTINCT FROM newer.contributions THEN 'changed' END AS change,
       older.contributions AS previous_contributions, newer.contributions
FROM (SELECT * FROM sides WHERE listed_on = extract_date) AS newer
FULL JOIN (SELECT * FROM sides WHERE listed_on = previous_date) AS older
    USING (org, extract_date, repo_name, contributor_id, previous_date)
WHERE change IS NOT NULL
