"""Test reports against hand-computed results on small datasets. Each case covers a tie, a null or a boundary."""

from datetime import date, datetime

import pytest

from forgelens.catalog import all_queries
from tests.compare import collect_sorted_rows
from tests.records import ORG, append_rows, commit, contributor, repository

QUERIES = all_queries()
FIRST = date(2026, 1, 10)
SECOND = date(2026, 1, 30)
THIRD = date(2026, 2, 19)
OLD = "2025-01-01T00:00:00Z"
NEW = "2026-03-15T00:00:00Z"


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on the given rows and collects the selected columns as sorted tuples."""

    def run_query(query_name: str, columns: str, **tables: list[dict]) -> list[tuple]:
        data_dir = append_rows(
            tmp_path, **{f"raw_{table}": rows for table, rows in tables.items()}
        )
        return collect_sorted_rows(
            QUERIES[query_name](spark, data_dir), *columns.split()
        )

    return run_query


def make_filler_repositories(count: int, **fields) -> list[dict]:
    """Build active repositories, pushed after ``OLD`` and before ``NEW``, that count toward the selection limit."""
    return [repository(1_000 + i, f"filler{i:03d}", **fields) for i in range(count)]


def test_selection_changes_classifies_repository_movement(answer):
    before = [
        repository(repo_id, name, OLD, day=FIRST)
        for repo_id, name in enumerate("abcd", 1)
    ]
    after = [
        repository(2, "b", OLD, day=SECOND, disabled=None),
        repository(4, "d", OLD, day=SECOND),
        repository(3, "c", OLD, day=SECOND, position=9),
        *make_filler_repositories(199, day=SECOND),
    ]
    assert answer(
        "selection_changes",
        "repo_id previous_rank activity_rank movement",
        repos=before + after,
    )[:5] == [
        (1, 1, None, "removed"),
        (2, 2, None, "inactive"),
        (3, 3, 200, "stayed"),
        (4, 4, None, "outranked"),
        (1_000, None, 1, "entered"),
    ]


def test_star_growth_is_daily_rate_since_previous_observation(answer):
    stars = [
        (1, FIRST, 0),
        (1, THIRD, 40),
        (2, SECOND, 5),
        (2, THIRD, 25),
        (3, SECOND, None),
        (3, THIRD, 9),
    ]
    stars += [(4, SECOND, 9), (4, THIRD, 4), (5, THIRD, 99)]
    repos = [
        repository(repo_id, f"r{repo_id}", day=day, stargazers_count=count)
        for repo_id, day, count in stars
    ]
    assert answer(
        "star_growth", "repo_id previous_date stars_per_day trending_rank", repos=repos
    ) == [
        (1, FIRST, 1.0, 1),
        (2, SECOND, 1.0, 2),
        (3, SECOND, None, 4),
        (4, SECOND, -0.25, 3),
    ]


def test_contribution_changes_uses_first_record_per_account_id(answer):
    before = [("old-login", 1, 5), ("b", 2, None), ("c", 3, None), ("d", 4, 1)]
    after = [
        ("new-login", 1, 5),
        ("b", 2, None),
        ("c", 3, 2),
        ("e", 5, None),
        ("new-login", 1, 9),
        (None, None, 3),
    ]
    contributors = [
        contributor(position, login, count, id=account_id, day=day)
        for day, snapshot in ((FIRST, before), (SECOND, after))
        for position, (login, account_id, count) in enumerate(snapshot)
    ]
    actual = answer(
        "contribution_changes",
        "contributor_id change contributions",
        contributors=contributors,
    )
    assert actual == [(3, "changed", 2), (4, "left", None), (5, "joined", None)]


def test_late_commits_does_not_count_same_day_snapshot_as_missed(answer):
    commits = [
        commit("anchor", at=None, day=FIRST),
        commit("same-day", at="2026-01-10T00:00:00Z", day=SECOND),
        commit("day-before", at="2026-01-10T05:00:00+05:30", day=SECOND),
        commit("elsewhere", at=OLD, day=SECOND, repo="docs"),
    ]
    assert answer(
        "late_commits", "sha missed_snapshots days_late", commits=commits
    ) == [("day-before", 1, 21)]


def test_vanished_commits_excludes_commit_at_next_window_boundary(answer):
    timestamps = {
        "edge": "2025-12-31T23:59:59Z",
        "inside": "2026-01-01T00:00:00Z",
        "future": "2026-01-11T00:00:00Z",
    }
    commits = [commit(sha, at=ts, day=FIRST) for sha, ts in timestamps.items()]
    commits += [
        commit("back", at=timestamps["inside"], day=day) for day in (FIRST, THIRD)
    ]
    commits.append(commit("undated", at=None, day=SECOND))
    assert answer("vanished_commits", "sha missing_from", commits=commits) == [
        ("inside", SECOND)
    ]


def test_duplicate_commits_distinguishes_pagination_duplicates_from_snapshot_overlap(
    answer,
):
    commits = [
        *[commit("a", day=FIRST)] * 2,
        commit("a", None, day=SECOND),
        *[commit("b", None)] * 2,
    ]
    commits.append(commit("a", repo="docs"))
    actual = answer(
        "duplicate_commits",
        "sha record_count paging_repeats account_changed",
        commits=commits,
    )
    assert actual == [("a", 3, 1, True), ("b", 2, 1, False)]


def test_anonymous_contributors_distinguishes_anonymous_type_from_missing_login(answer):
    contributors = [
        contributor(1, "ann"),
        contributor(2, "bo", type="Anonymous"),
        contributor(3, name="unknown"),
        contributor(4, type=None),
        contributor(5, contributions=None),
    ]
    columns = "raw_records raw_anonymous mismatched_records clean_contributors clean_anonymous anonymous_share"
    assert answer("anonymous_contributors", columns, contributors=contributors) == [
        (5, 3, 2, 4, 2, 0.5)
    ]


def test_orphan_repositories_reports_reason_for_missing_id(answer):
    repos = [
        *make_filler_repositories(200),
        repository(1, "late", OLD),
        repository(2, "doubt", NEW, archived=None),
    ]
    commits = [
        commit("a", repo=name) for name in ("late", "late", "doubt", "filler000")
    ]
    tables = {
        "repos": repos,
        "commits": commits,
        "contributors": [contributor(1, repo="FILLER000")] * 2,
    }
    assert answer(
        "orphan_repositories",
        "repo_name reason commit_count contributor_records",
        **tables,
    ) == [
        ("FILLER000", "unlisted", 0, 2),
        ("doubt", "inactive", 1, 0),
        ("late", "over_limit", 1, 0),
    ]


def test_contributions_equal_to_recent_commits_are_not_undercounted(answer):
    counts = [("even", 2), ("short", 1), ("short", 9), ("unknown", None), ("idle", 0)]
    records = [
        contributor(position, login, count)
        for position, (login, count) in enumerate(counts)
    ]
    commits = [
        commit(f"{login}{n}", login)
        for login in ("even", "short", "unknown", "new")
        for n in (1, 2, 2)
    ]
    assert answer(
        "reconcile_contributors",
        "login recent_commits status",
        contributors=records,
        commits=commits,
    ) == [
        ("even", 2, "active"),
        ("idle", 0, "dormant"),
        ("new", 2, "unlisted"),
        ("short", 2, "undercounted"),
        ("unknown", 2, "active"),
    ]


def test_repository_name_resolves_as_of_snapshot_date(answer):
    repos = [
        repository(1, "Old", day=FIRST),
        repository(2, "old", day=FIRST),
        repository(2, "new", day=SECOND),
    ]
    commit_specs = [
        ("a", "OLD", FIRST),
        ("a", "new", SECOND),
        ("b", "New", SECOND),
        ("c", "new", FIRST),
    ]
    commits = [commit(sha, repo=name, day=day) for sha, name, day in commit_specs]
    actual = answer(
        "activity_across_renames",
        "repo_id latest_name name_count commit_count",
        repos=repos,
        commits=commits,
    )
    assert actual == [(None, "new", 1, 1), (2, "New", 3, 2)]


def test_account_renames_breaks_last_seen_ties_by_newest_login(answer):
    history = [
        ("Ann", 1, FIRST),
        ("Ann", 1, SECOND),
        ("ann", 1, SECOND),
        ("bo", 2, FIRST),
        (None, 2, SECOND),
    ]
    contributors = [
        contributor(i, login, id=account_id, day=day)
        for i, (login, account_id, day) in enumerate(history)
    ]
    actual = answer(
        "account_renames", "login first_seen current_login", contributors=contributors
    )
    assert actual == [("Ann", FIRST, "ann"), ("ann", SECOND, "ann")]


def test_activity_rollup_distinguishes_null_month_from_subtotal(answer):
    commits = [commit("a"), commit("b", None, at="unknown"), commit("a", repo="docs")]
    march = datetime(2026, 3, 1)
    assert answer(
        "activity_rollup",
        "level repo_name activity_month commit_count author_count",
        commits=commits,
    ) == [
        ("all", None, None, 3, 1),
        ("month", "core", None, 1, 0),
        ("month", "core", march, 1, 1),
        ("month", "docs", march, 1, 1),
        ("org", None, None, 3, 1),
        ("repo", "core", None, 2, 1),
        ("repo", "docs", None, 1, 1),
    ]


def test_language_change_is_effective_from_snapshot_date(answer):
    repos = [
        repository(1, "core", day=FIRST, language="C"),
        repository(1, "core", day=SECOND, language="Go"),
    ]
    timestamps = [
        "2026-01-01T00:00:00Z",
        "2026-01-29T23:59:59Z",
        "2026-01-30T00:00:00Z",
        None,
    ]
    commits = [
        *(commit(str(ts), at=ts) for ts in timestamps),
        commit("x", at=timestamps[0], repo="unlisted"),
    ]
    actual = answer(
        "language_trends",
        "language commit_count commit_share",
        repos=repos,
        commits=commits,
    )
    assert actual == [("C", 2, 0.5), ("Go", 1, 0.25), ("Unknown", 1, 0.25)]


def test_commit_punch_card_uses_utc_and_treats_null_author_as_non_bot(answer):
    monday = "2026-03-09T00:00:00"
    commits = [
        commit("a", None, f"{monday}+00:01"),
        commit("b", "x[BOT]", f"{monday}Z"),
        commit("c", "x[bot]", f"{monday}Z"),
    ]
    actual = answer(
        "commit_punch_card", "is_bot weekday hour_of_day commit_share", commits=commits
    )
    assert actual == [(False, 1, 0, 0.5), (False, 7, 23, 0.5), (True, 1, 0, 1.0)]


def test_top_author_share_excludes_unattributed_commits(answer):
    logins = ["x[bot]", "x[bot]", "x[bot]", "ann", None]
    commits = [
        *(commit(str(i), login) for i, login in enumerate(logins)),
        commit("a", None, repo="docs"),
    ]
    repos = [
        repository(repo_id, name)
        for repo_id, name in enumerate(["core", "docs", "idle"])
    ]
    columns = "repo_name commit_count_30d bot_commits active_authors top_author_share contributor_count_snapshot"
    assert answer(
        "repository_scorecard",
        columns,
        repos=repos,
        commits=commits * 2,
        contributors=[contributor(1)],
    ) == [
        ("core", 5, 3, 2, 0.75, 1),
        ("docs", 1, 0, 0, None, 0),
        ("idle", 0, 0, 0, None, 0),
    ]


def test_popularity_correlation_uses_average_rank_for_tied_star_counts(answer):
    samples = [
        (ORG, 0, 1),
        (ORG, 0, 2),
        (ORG, 1, 3),
        (ORG, 7, 4),
        (ORG, None, 9),
        (ORG, 50, 0),
        ("flat", 3, 1),
        ("flat", 3, 2),
    ]
    repos = [
        repository(i, f"r{i}", org=org, stargazers_count=stars)
        for i, (org, stars, _) in enumerate(samples)
    ]
    commits = [
        commit(str(sha), repo=f"r{i}", org=org)
        for i, (org, _, count) in enumerate(samples)
        for sha in range(count)
    ]
    overall, *by_org = answer(
        "popularity_correlation",
        "org observation_count pearson spearman",
        repos=repos,
        commits=commits,
    )
    assert overall[:2] == (None, 6)
    assert by_org == [
        (ORG, 4, pytest.approx(11 / 170**0.5), pytest.approx(0.9**0.5)),
        ("flat", 2, None, None),
    ]


def test_cohort_starts_within_snapshot_coverage(answer):
    days = [
        ("ann", "02-13"),
        ("ann", "03-08"),
        ("ann", "03-09"),
        ("bo", "03-02"),
        ("cy", "02-14"),
        ("x[bot]", "03-02"),
    ]
    commits = [
        commit(login + day, login, f"2026-{day}T12:00:00Z") for login, day in days
    ]
    assert answer(
        "cohort_retention",
        "cohort_week weeks_since cohort_size retention",
        commits=commits,
    ) == [
        (datetime(2026, 2, 9), 0, 1, 1.0),
        (datetime(2026, 3, 2), 0, 2, 1.0),
        (datetime(2026, 3, 2), 1, 2, 0.5),
    ]


def test_top_authors_deduplicates_mirrored_commits(answer):
    commits = [
        commit(sha, "zed", repo=repo) for sha in "ab" for repo in ("mirror", "core")
    ]
    commits += [commit(f"c{i}", f"u{i:02d}") for i in range(20)]
    actual = answer(
        "top_authors",
        "author_rank author_login commit_count repo_count main_repo",
        commits=commits,
    )
    assert actual[0] == (1, "zed", 2, 2, "core") and actual[-1] == (
        20,
        "u18",
        1,
        1,
        "core",
    )


def test_cleaning_filters_repositories_on_latest_record(answer):
    repos = [
        repository(1, "a", OLD),
        repository(1, "a", NEW, position=5, archived=True),
        repository(2, "b", None),
    ]
    actual = answer(
        "layer_row_counts",
        "dataset bronze_rows silver_rows",
        repos=repos,
        commits=[commit("a")] * 2,
    )
    assert actual == [("commits", 2, 1), ("contributors", 0, 0), ("repositories", 3, 1)]


def test_report_previews_sorts_null_amounts_last_and_breaks_ties_by_label(answer):
    repos = [
        repository(1, "a", language="Unknown"),
        *make_filler_repositories(20, stargazers_count=0),
    ]
    lines = answer("report_previews", "report line label amount", repos=repos)
    assert lines[:2] == [
        ("language_distribution", 1, "Unknown", 20),
        ("language_distribution", 2, "Unknown", 1),
    ]
    assert lines[2:] == [
        ("popularity_vs_activity", i + 1, f"filler{i:03d}", 0) for i in range(20)
    ]


def test_issue_references_matches_whole_tokens_and_deduplicates_per_commit(answer):
    messages = ["fix #7, #7 and #007", "(#7) AB-1 xAB-2 A-3 AB-4x #5_ a#6 éCD-8é", None]
    commits = [commit(str(i), message=message) for i, message in enumerate(messages)]
    actual = answer(
        "issue_references", "reference commit_count author_count", commits=commits
    )
    assert actual == [("#007", 1, 1), ("#7", 2, 1), ("AB-1", 1, 1), ("CD-8", 1, 1)]
