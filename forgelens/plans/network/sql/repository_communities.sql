WITH RECURSIVE reached AS (
    SELECT DISTINCT [org, repo_name] AS origin, org, repo_name FROM history
    UNION
    SELECT origin, other.org, other.repo_name
    FROM reached JOIN authorship USING (org, repo_name) JOIN authorship AS other USING (author_login)
),
members AS (SELECT org, repo_name, min(origin) AS community FROM reached GROUP BY ALL)
SELECT org, repo_name, community[1] AS community_org, community[2] AS community_repo, community_size, community_authors
FROM members JOIN (
    SELECT community, count(DISTINCT (org, repo_name)) AS community_size,
           count(DISTINCT author_login) AS community_authors
    FROM members LEFT JOIN authorship USING (org, repo_name) GROUP BY community) USING (community)
