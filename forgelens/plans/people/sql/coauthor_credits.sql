WITH signed AS (
    SELECT org, repo_name, lower(trim(commit_author_email, ' ')) AS author,
           [lower(trim(regexp_extract(rtrim(line, chr(13) || ' '), '<([^<>]*)>$', 1), ' '))
            FOR line IN string_split(coalesce(message, ''), chr(10))
            IF starts_with(lower(line), 'co-authored-by:')] AS coauthors
    FROM history
),
credited AS (
    SELECT *, list_distinct([address FOR address IN list_append(coauthors, author) IF address <> '']) AS addresses
    FROM signed
)
SELECT org, repo_name, email, count(*) FILTER (email = author) AS authored,
       count(*) FILTER (email IS DISTINCT FROM author) AS coauthored, sum(1 / len(addresses)) AS credit
FROM (SELECT *, unnest(addresses) AS email FROM credited) GROUP BY org, repo_name, email
