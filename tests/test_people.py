"""Tests for identity resolution across emails, accounts and anonymous contributor names."""

from collections import Counter

from forgelens.catalog import read_module_sql
from forgelens.plans.people import anonymous, identities
from forgelens.sources.tables import read_commits
from tests import brute_force
from tests.compare import collect_sorted_rows, run_sql, select
from tests.records import append_rows, commit, contributor, make_input_df, read_rows


def test_identities_match_connected_components(spark, data_dir):
    query = "SELECT lower(trim(commit_author_email, ' ')) AS email, author_id, sha FROM commit_records"
    records = select(data_dir, f"{query} WHERE email <> ''")
    identity_by_email = brute_force.components(
        {(email, account_id) for email, account_id, _ in records}
    )
    distinct_counts = [
        Counter(
            key
            for key, value in {
                (identity_by_email[record[0]], record[field]) for record in records
            }
            if value is not None
        )
        for field in range(3)
    ]

    expected = sorted(
        (email, key, *(counts[key] for counts in distinct_counts))
        for email, key in identity_by_email.items()
    )
    assert (
        collect_sorted_rows(identities.query_resolve_identities(spark, data_dir))
        == expected
    )


def test_matches_anonymous_names_by_strongest_evidence(spark):
    authors = [
        ("core", 1, "Marta O'Doe"),
        ("docs", 2, "Marta ODoe"),
        ("docs", 3, "Pat Elsewhere"),
        ("core", 4, "Sam Twice"),
        ("core", 5, "Sam Twice"),
        ("core", 6, "dev"),
    ]
    commits = [
        commit(str(n), f"user{n}", repo=repo, account=n, name=name)
        for repo, n, name in authors
    ]
    commits.append(commit("x", "far", org="other", account=7, name="Far Away"))
    commits.append(commit("y", "b[bot]", account=8, name="B B"))
    expected = {
        "O'Døe, Márta": ("matched", "name_in_repo", "user1"),
        "Pat Elsewhere": ("matched", "name_in_org", "user3"),
        "Martha O'Doe": ("matched", "similar_name_in_repo", "user1"),
        "Pat Elsewehre": ("matched", "similar_name_in_org", "user3"),
        "M. O'Doe Jr.": ("matched", "initial_in_repo", "user1"),
        "marta": ("matched", "given_name_in_repo", "user1"),
        "USER4": ("matched", "name_in_repo", "user4"),
        "Sam Twice": ("ambiguous", "name_in_repo", None),
        **dict.fromkeys(
            ["Marta Other", "pat", "Dev ", "Far Away", "B B", ""],
            ("unmatched", None, None),
        ),
    }
    contributors = [
        contributor(position, name=name)
        for position, name in enumerate([*expected, "marta", None])
    ]

    matches_df = anonymous.match_anonymous_contributors(
        make_input_df(spark, "raw_contributors", contributors),
        make_input_df(spark, "raw_commits", commits),
    )
    actual = collect_sorted_rows(
        matches_df, "anonymous_name", "status", "evidence", "login"
    )
    assert actual == sorted((name, *outcome) for name, outcome in expected.items())


def test_fuzzy_matching_tolerates_one_typo_across_name_lengths(spark):
    long_name = "Maximiliana Wilhelmina Theodora von Hohenberg zu Niederwald am Bergsee"
    author_names = ["Kim Jones", long_name, "A Li", "Build 17"]
    expected_ids = {
        "Kim Joness": 0,
        "Him Jones": 0,
        long_name.replace("dora", "dore"): 1,
        "A Lu": None,
        "Build 18": None,
    }
    commits = [
        commit(str(n), f"user{n}", account=n, name=name)
        for n, name in enumerate(author_names)
    ]
    contributors = [
        contributor(position, name=name) for position, name in enumerate(expected_ids)
    ]

    matches_df = anonymous.match_anonymous_contributors(
        make_input_df(spark, "raw_contributors", contributors),
        make_input_df(spark, "raw_commits", commits),
    )
    assert (
        dict(collect_sorted_rows(matches_df, "anonymous_name", "contributor_id"))
        == expected_ids
    )


def test_people_counts_deduplicate_contributors(spark, tmp_path):
    contributors = [
        contributor(1, "marta", id=1),
        contributor(2, "marta-renamed", id=1),
        contributor(3, name="Doe, Marta"),
        contributor(4, name="Somebody Else"),
        contributor(5),
        contributor(6, "no-id"),
    ]
    commits = [commit("a", "marta", account=1, name="Marta Doe")]
    counts_df = anonymous.query_people_counts(
        spark,
        append_rows(tmp_path, raw_contributors=contributors * 2, raw_commits=commits),
    )
    assert collect_sorted_rows(
        counts_df, "contributor_count_snapshot", "matched_entries", "people_count"
    ) == [(6, 1, 4)]


def test_name_matches_agree_with_held_out_emails(spark, sample_dir):
    """Use authors who commit both with and without an account under the same email as held-out ground truth."""
    ground_truth = {
        row[:3]: row[3]
        for row in run_sql(
            sample_dir, read_module_sql(anonymous, "accounts_sharing_an_email")
        )[1]
    }
    contributors = [
        contributor(position, name=name, org=org, repo=repo)
        for position, (org, repo, name) in enumerate(ground_truth)
    ]

    matches_df = anonymous.match_anonymous_contributors(
        make_input_df(spark, "raw_contributors", contributors),
        read_commits(spark, sample_dir),
    )
    matched_rows = collect_sorted_rows(
        matches_df.filter("status = 'matched'"),
        "org",
        "repo_name",
        "anonymous_name",
        "contributor_id",
    )
    correct_count = sum(row[3] in ground_truth[row[:3]] for row in matched_rows)
    assert (
        len(ground_truth) >= 20
        and correct_count >= 0.9 * len(matched_rows)
        and correct_count >= 0.6 * len(ground_truth)
    )


def test_misspelled_imported_names_match_accounts_with_same_email(spark, sample_dir):
    query = "SELECT org, lower(trim(commit_author_email)), min(author_id) FROM commit_records GROUP BY ALL"
    account_by_org_email = {
        row[:2]: row[2]
        for row in select(sample_dir, f"{query} HAVING count(DISTINCT author_id) = 1")
    }
    ground_truth = {
        (record["org"], record["repo"], record["name"]): account_by_org_email[key]
        for record in read_rows(sample_dir, "imported_contributors")
        if record["name"]
        and record["email"]
        and (key := (record["org"], record["email"].strip().lower()))
        in account_by_org_email
    }
    contributors = [
        contributor(position, name=name, org=org, repo=repo)
        for position, (org, repo, name) in enumerate(ground_truth)
    ]

    matches_df = anonymous.match_anonymous_contributors(
        make_input_df(spark, "raw_contributors", contributors),
        read_commits(spark, sample_dir),
    )
    matched_rows = collect_sorted_rows(
        matches_df.filter("status = 'matched'"),
        "org",
        "repo_name",
        "anonymous_name",
        "contributor_id",
    )
    correct_count = sum(row[3] == ground_truth[row[:3]] for row in matched_rows)
    assert (
        len(ground_truth) >= 100
        and correct_count >= 0.98 * len(matched_rows)
        and correct_count >= 0.8 * len(ground_truth)
    )
