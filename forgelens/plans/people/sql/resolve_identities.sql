WITH RECURSIVE signed AS (
    SELECT lower(trim(commit_author_email, ' ')) AS email, author_id, sha FROM commit_records WHERE email <> ''
),
links AS (SELECT DISTINCT email, author_id FROM signed),
reached AS (
    SELECT email AS origin, email FROM links
    UNION
    SELECT origin, other.email FROM reached JOIN links USING (email) JOIN links AS other USING (author_id)
),
people AS (SELECT email, min(origin) AS person_key FROM reached GROUP BY email)
SELECT * FROM people JOIN (
    SELECT person_key, count(DISTINCT email) AS email_count, count(DISTINCT author_id) AS account_count,
           count(DISTINCT sha) AS commit_count
    FROM signed JOIN people USING (email) GROUP BY person_key) USING (person_key)
