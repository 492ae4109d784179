"""Tests for the cleaning and reporting rules on handwritten rows, and for the jobs that publish the layers."""

from datetime import date, datetime

import pytest

from forgelens.plans.layers import (
    analytics,
    backfill,
    bronze,
    checks,
    gold,
    previews,
    silver,
)
from forgelens.sources.stored_table import StoredTable
from tests.compare import collect_sorted_rows
from tests.records import (
    EXTRACT_DATE,
    DEFAULT_TIMESTAMP,
    ORG,
    commit,
    contributor,
    make_input_df,
    page,
    repository,
)

WEEK_START = datetime(2026, 3, 9)


def get_selected_repo_names(spark, records: list[dict], limit: int = 200) -> list[str]:
    selected_df = silver.clean_repositories(
        make_input_df(spark, "raw_repos", records), limit
    )
    return [name for (name,) in collect_sorted_rows(selected_df, "repo_name")]


def flatten_and_dedup_commits(spark, records: list[dict]):
    return silver.dedup_commits(
        silver.flatten_commits(make_input_df(spark, "raw_commits", records))
    )


def test_excludes_repository_with_newer_archived_record_or_null_flag(spark):
    records = [
        repository(1, "archived since", "2026-01-01T00:00:00Z"),
        repository(1, "archived since", position=9, archived=True),
        repository(2, "in doubt", disabled=None),
        repository(3, "active"),
    ]
    assert get_selected_repo_names(spark, records) == ["active"]


def test_repo_limit_breaks_ties_by_name_and_ranks_invalid_timestamps_last(spark):
    records = [
        repository(1, "a", "unknown"),
        repository(2, "c"),
        repository(3, "b"),
        repository(4, "B"),
    ]
    assert get_selected_repo_names(spark, records, limit=2) == ["B", "b"]


def test_deduplicates_commits_per_repository_even_without_repo_id(spark):
    raw_commits_df = make_input_df(
        spark,
        "raw_commits",
        [commit("a", repo=repo) for repo in ("core", "core", "x", "y")],
    )
    repos_df = silver.clean_repositories(
        make_input_df(
            spark, "raw_repos", [repository(1, "core"), repository(2, "core")]
        )
    )
    commits_df = silver.clean_commits(raw_commits_df, repos_df)
    assert collect_sorted_rows(commits_df, "repo_name", "repo_id") == [
        ("core", 2),
        ("x", None),
        ("y", None),
    ]


@pytest.mark.parametrize("messages", [("a", "b", None), (None, "b", "a")])
def test_deduplication_of_conflicting_commits_is_order_independent(spark, messages):
    assert collect_sorted_rows(
        flatten_and_dedup_commits(
            spark, [commit("x", message=message) for message in messages]
        ),
        "message",
    ) == [("a",)]


def test_deduplicates_anonymous_contributors_by_name_and_count(spark):
    names_and_counts = [
        ("X", 3),
        ("X", 3),
        ("X", 4),
        (None, 1),
        ("unknown", 1),
        ("X:3", None),
    ]
    records = [
        contributor(position, None, count, name=name)
        for position, (name, count) in enumerate(names_and_counts)
    ]
    deduped_df = silver.dedup_contributors(
        make_input_df(spark, "raw_contributors", records)
    )
    assert collect_sorted_rows(deduped_df, "contributor_name", "contributions") == [
        (None, 1),
        ("X", 3),
        ("X", 4),
        ("X:3", None),
    ]


def test_author_is_new_in_first_week_and_returning_in_later_or_null_weeks(spark):
    commits_df = flatten_and_dedup_commits(
        spark,
        [commit("a", at="2026-02-23T00:00:00Z"), commit("b"), commit("c", at=None)],
    )
    assert collect_sorted_rows(
        gold.contributor_timeline(commits_df), "activity_week", "contributor_status"
    ) == [
        (None, "returning"),
        (datetime(2026, 2, 23), "new"),
        (WEEK_START, "returning"),
    ]


def test_contributor_shares_exclude_commits_without_account(spark):
    commits_df = flatten_and_dedup_commits(
        spark,
        [
            commit(str(n), login)
            for n, login in enumerate(["bo", "bo", "ann", "ann", None])
        ],
    )
    concentration = collect_sorted_rows(
        gold.contributor_concentration(commits_df).drop(
            "org", "extract_date", "repo_name"
        )
    )
    assert concentration == [("ann", 2, 1, 4, 0.5), ("bo", 2, 2, 4, 0.5)]
    assert collect_sorted_rows(gold.repo_activity(commits_df), "commit_count_30d") == [
        (5,)
    ]


def test_null_language_is_grouped_separately_from_literal_unknown(spark):
    repos_df = make_input_df(
        spark, "raw_repos", [repository(1, "a"), repository(2, "b", language="Unknown")]
    )
    languages_df = gold.language_distribution(silver.clean_repositories(repos_df))
    assert collect_sorted_rows(languages_df, "language", "repository_count") == [
        ("Unknown", 1),
        ("Unknown", 1),
    ]


def test_final_checks_detect_remaining_duplicates(spark):
    raw_commits_df = make_input_df(spark, "raw_commits", [commit("a")] * 3)
    contributors_df = silver.dedup_contributors(
        make_input_df(spark, "raw_contributors", [])
    )
    checks_df = checks.final_checks(
        raw_commits_df, silver.flatten_commits(raw_commits_df), contributors_df
    )
    assert collect_sorted_rows(checks_df) == [(ORG, EXTRACT_DATE, 1, 1, 0, 0, False)]


def test_behavior_preview_returns_first_sorted_rows_per_snapshot(spark, small_dir):
    sort_cols = [
        "org",
        "extract_date",
        "repo_name",
        "activity_week",
        "contributor_rank",
    ]
    report = collect_sorted_rows(
        gold.query_contributor_behavior(spark, small_dir), *sort_cols
    )
    snapshots = [
        [row for row in report if row[:2] == snapshot]
        for snapshot in sorted({row[:2] for row in report})
    ]

    preview_df = previews.query_contributor_behavior_preview(spark, small_dir, lines=3)
    assert collect_sorted_rows(preview_df, *sort_cols, "line") == [
        (*row, n) for rows in snapshots for n, row in enumerate(rows[:3], 1)
    ]


def make_snapshot_pages(org: str) -> list[dict]:
    repos = [
        repository(1, "core", language="Scala", stargazers_count=400, forks_count=28),
        repository(2, "attic", archived=True),
    ]
    return [
        page("repos", repos, org=org),
        page(
            "commits",
            [commit("a"), commit("a"), commit("b", None)],
            repo="core",
            org=org,
        ),
        # Intentionally truncated JSON.
        page("commits", '[{"sha": "lost"}, {"sha', 2, repo="core", org=org),
        page(
            "contributors",
            [contributor(1, "ann"), contributor(2, name="Kim")],
            repo="core",
            org=org,
        ),
    ]


def test_analytics_publishes_all_tables_and_rerun_overwrites_only_its_snapshot(
    spark, warehouse, caplog
):
    def read_published_rows(name: str, org: str = ORG) -> list[tuple]:
        return [
            row[2:]
            for row in collect_sorted_rows(
                analytics.published_table(spark, warehouse, name).read()
            )
            if row[0] == org
        ]

    analytics.run_analytics(
        make_input_df(
            spark, "raw_pages", make_snapshot_pages(ORG) + make_snapshot_pages("other")
        ),
        warehouse,
    )
    timestamp = datetime.fromisoformat(DEFAULT_TIMESTAMP).replace(tzinfo=None)
    expected = {
        "repositories": [
            (1, "core", "acme/core", "Scala", 400, 28, None, None, None, timestamp)
        ],
        "commits": [
            ("core", "a", "ann", None, None, None, timestamp, None, 1),
            ("core", "b", None, None, None, None, timestamp, None, 1),
        ],
        "contributors": [
            ("core", None, None, "Kim", 1, "Anonymous", True, 1),
            ("core", "ann", None, None, 1, "User", False, 1),
        ],
        "repo_activity": [("core", 2)],
        "weekly_trends": [("core", WEEK_START, 2)],
        "monthly_trends": [("core", datetime(2026, 3, 1), 2)],
        "language_distribution": [("Scala", 1)],
        "contributor_counts": [("core", 2)],
        "popularity_vs_activity": [(1, "core", 400, 28, 2)],
        "contributor_timeline": [("core", "ann", WEEK_START, 1, WEEK_START, "new")],
        "contributor_concentration": [("core", "ann", 1, 1, 1, 1.0)],
        "contributor_behavior": [
            ("core", "ann", WEEK_START, 1, WEEK_START, "new", 1, 1, 1, 1.0)
        ],
        "checks": [(1, 0, 0, 1, True)],
    }
    assert {name: read_published_rows(name) for name in expected} == expected
    assert "'broken_pages': 2" in caplog.text

    row_counts_df = analytics.run_analytics(
        make_input_df(spark, "raw_pages", make_snapshot_pages(ORG)[:1]),
        warehouse,
        repo_limit=0,
    )
    assert collect_sorted_rows(row_counts_df, "org", "row_count") == [(ORG, 0)] * 10
    for name in ("repositories", "contributors", "contributor_behavior"):
        assert (
            read_published_rows(name) == []
            and read_published_rows(name, "other") == expected[name]
        )
    assert collect_sorted_rows(
        bronze.broken_page_table(spark, warehouse).read(), "org"
    ) == [("other",)]


def test_backfill_interrupted_before_ledger_write_resumes_without_duplicates(
    spark, warehouse, monkeypatch
):
    days = [date(2026, 1, day) for day in (1, 2, 3)]
    raw_commits_df = make_input_df(
        spark, "raw_commits", [commit(sha, day=day) for day in days for sha in "aab"]
    )
    backfill.backfill(raw_commits_df, warehouse, attempt=1, max_dates=1)

    original_replace = StoredTable.replace

    def fail_on_ledger_write(table, rows):
        if table.path.endswith("ledger"):
            raise InterruptedError
        return original_replace(table, rows.limit(1))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "replace", fail_on_ledger_write)
        backfill.backfill(raw_commits_df, warehouse, attempt=2)
    backfill.backfill(raw_commits_df, warehouse, attempt=3, dates_per_load=1)
    stored_df = backfill.commit_table(spark, warehouse).read()
    ledger_df = backfill.backfill(raw_commits_df, warehouse, attempt=4)

    assert collect_sorted_rows(
        ledger_df, "extract_date", "attempt", "commit_count"
    ) == list(zip(days, (1, 3, 3), (2, 2, 2)))
    assert collect_sorted_rows(stored_df, "extract_date", "sha") == [
        (day, sha) for day in days for sha in "ab"
    ]
    assert set(backfill.commit_table(spark, warehouse).read().inputFiles()) == set(
        stored_df.inputFiles()
    )
