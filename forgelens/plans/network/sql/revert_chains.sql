WITH RECURSIVE reverts AS (
    SELECT org, repo_name, sha, regexp_extract(message, 'This reverts commit ([0-9a-f]{40})', 1) AS target_sha
    FROM history WHERE target_sha <> ''
),
chains AS (
    SELECT *, target_sha AS root_sha, 1 AS depth FROM reverts
    WHERE (org, repo_name, target_sha) NOT IN (SELECT (org, repo_name, sha) FROM reverts)
    UNION ALL
    SELECT reverts.*, root_sha, depth + 1
    FROM reverts JOIN chains
        ON chains.org = reverts.org AND chains.repo_name = reverts.repo_name AND chains.sha = reverts.target_sha
)
SELECT *, (org, repo_name, root_sha) IN (SELECT (org, repo_name, sha) FROM history) AS root_found,
       depth % 2 = 0 AS restores
FROM chains
