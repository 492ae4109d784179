-- For each name that commits without an account, the accounts of its organisation that use the same email.
SELECT bare.org, bare.repo_name, bare.commit_author_name AS name, list(DISTINCT linked.author_id) AS accounts
FROM commit_records AS bare JOIN commit_records AS linked
    ON lower(trim(bare.commit_author_email)) = lower(trim(linked.commit_author_email)) AND bare.org = linked.org
WHERE bare.author_id IS NULL AND NOT ends_with(linked.author_login, '[bot]')
    AND bare.commit_author_email LIKE '%.%@%' AND bare.commit_author_name IS NOT NULL
GROUP BY ALL
