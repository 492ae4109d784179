"""Tests for report edge cases, with hand-calculated expected results."""

from datetime import datetime, timedelta
from itertools import count

import pytest

from forgelens.plans.activity import timeseries
from forgelens.plans.history.commits import commit_history
from forgelens.plans.layers.silver import flatten_commits
from forgelens.plans.people import engagement, workload
from forgelens.plans.quality import commits as quality
from forgelens.schemas import SNAPSHOT_KEYS
from forgelens.sources.stored_table import StoredTable
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.records import EXTRACT_DATE, commit, make_input_df


def days_ago(days: int) -> str:
    """Return the timestamp for noon UTC the given number of days before the extract date (a Monday)."""
    return f"{EXTRACT_DATE - timedelta(days)}T12:00:00Z"


@pytest.fixture
def commits(spark):
    """Return a factory that builds a DataFrame with one commit per given login and age in days."""
    shas = map(str, count())

    def make_commits_df(**ages_by_login: list[int]):
        rows = [
            commit(next(shas), login, days_ago(age))
            for login, ages in ages_by_login.items()
            for age in ages
        ]
        return make_input_df(spark, "raw_commits", rows)

    return make_commits_df


def test_rolling_window_excludes_author_on_day_30(commits):
    rolling_df = timeseries.rolling_activity(
        commit_history(commits(ann=[30], bo=[1, 0, 0]))
    )
    assert [row[3:] for row in collect_sorted_rows(rolling_df)] == [
        (1, 1, 1),
        (1, 2, 2),
        (2, 3, 1),
    ]


@pytest.mark.parametrize("earlier, spikes", [(28, [(5, 1.0)]), (29, [])])
def test_spike_threshold_includes_exactly_five_times_baseline(commits, earlier, spikes):
    spikes_df = timeseries.activity_spikes(commits(ann=[28] * earlier + [0] * 5))
    assert collect_sorted_rows(spikes_df, "commit_count", "baseline") == spikes


def test_momentum_fills_inactive_weeks_and_ignores_commits_before_window(commits):
    weekly_rows = collect_sorted_rows(
        timeseries.weekly_momentum(commits(ann=[31, 30, 14, 14, 0]))
    )
    assert [row[3:] for row in weekly_rows] == [
        (1, None, 1.0, 1),
        (0, -1, 1 / 2, 1),
        (0, 0, 1 / 3, 1),
        (2, 2, 3 / 4, 3),
        (0, -2, 2 / 4, 3),
        (1, 1, 3 / 4, 4),
    ]


def test_contributor_flow_tracks_new_retained_lapsed_and_resumed_states(commits):
    flow_rows = collect_sorted_rows(
        engagement.compute_contributor_flow(commits(ann=[21, 14, 0]))
    )
    assert [row[3:] for row in flow_rows] == [
        (1, 1, 0, 0, 0),
        (1, 0, 1, 0, 0),
        (0, 0, 0, 0, 1),
        (1, 0, 0, 1, 0),
    ]


def test_streak_ties_resolve_to_earliest(commits):
    (streak_row,) = collect_sorted_rows(
        engagement.compute_author_streaks(commits(ann=[30, 28, 14, 3]))
    )
    assert streak_row[2:] == (4, 2, datetime(2026, 2, 9), 3)


def test_bus_factor_threshold_includes_exactly_half_of_commits(commits):
    bus_factor_df = workload.bus_factor(
        flatten_commits(commits(ann=[0, 0], bo=[0], cy=[0]))
    )
    assert_rows_equal(
        [row[3:] for row in collect_sorted_rows(bus_factor_df)],
        [(3, 4, 1, 6 / 16, 2 / 12)],
    )


def test_every_commit_is_stored_as_either_accepted_or_rejected(spark, warehouse):
    valid_timestamps = {"today": days_ago(0), "oldest": days_ago(30)}
    invalid_timestamps = {
        "future": days_ago(-1),
        "before_window": days_ago(31),
        "unreadable": "",
        "missing": None,
    }
    commits_df = make_input_df(
        spark,
        "raw_commits",
        [
            commit(sha, at=timestamp)
            for sha, timestamp in (valid_timestamps | invalid_timestamps).items()
        ]
        * 2,
    )

    rejected_df = quality.quarantine_commit_times(commits_df, warehouse)
    accepted_df = StoredTable(
        spark, f"{warehouse}/accepted_commits", SNAPSHOT_KEYS
    ).read()
    assert collect_sorted_rows(rejected_df, "sha", "reason") == sorted(
        zip(invalid_timestamps, invalid_timestamps)
    )
    assert collect_sorted_rows(accepted_df, "sha") == [("oldest",), ("today",)]
