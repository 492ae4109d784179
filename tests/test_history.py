"""Stored tables converge to the same state when snapshots are loaded out of order, incrementally, or twice."""

import pytest
from pyspark.sql import functions as F

from forgelens.catalog import get_equivalent_sql
from forgelens.plans.history import commits, repositories
from forgelens.plans.layers.silver import flatten_commits
from forgelens.sources.stored_table import StoredTable
from forgelens.sources.tables import read_commits, read_repos
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.odd_tables import EXTRACT_DATES
from tests.records import commit, make_input_df


def read_flat_commits(spark, data_dir):
    return flatten_commits(read_commits(spark, data_dir))


@pytest.mark.parametrize(
    "load, read, query",
    [
        (commits.merge_commits, read_commits, commits.query_merge_commit_history),
        (
            commits.refresh_weekly_trends,
            read_flat_commits,
            commits.query_refresh_weekly_trends,
        ),
        (
            repositories.merge_repositories,
            read_repos,
            repositories.query_merge_repositories,
        ),
        (
            repositories.update_versions,
            read_repos,
            repositories.query_repository_versions,
        ),
    ],
    ids=["commits", "weekly trends", "repositories", "versions"],
)
def test_incremental_loads_are_order_independent(
    spark, odd_dir, warehouse, load, read, query
):
    source_df = read(spark, odd_dir)
    for dates in (
        [EXTRACT_DATES[3], EXTRACT_DATES[0]],
        [EXTRACT_DATES[2]],
        [EXTRACT_DATES[1], EXTRACT_DATES[2], EXTRACT_DATES[0]],
    ):
        stored_df = load(source_df.filter(F.col("extract_date").isin(dates)), warehouse)
    assert_matches_sql(stored_df, odd_dir, get_equivalent_sql(query))


def test_retry_of_interrupted_refresh_removes_week_with_no_commits(
    spark, warehouse, monkeypatch
):
    def refresh_trends(record: dict):
        return commits.refresh_weekly_trends(
            flatten_commits(make_input_df(spark, "raw_commits", [record])), warehouse
        )

    original_replace = StoredTable.replace

    def fail_on_index_write(table, rows, clear=None):
        if table.path.endswith("commit_weeks"):
            raise InterruptedError
        return original_replace(table, rows, clear)

    refresh_trends(commit("a", day=EXTRACT_DATES[0]))
    corrected_commit = commit("a", None, at=None, day=EXTRACT_DATES[1])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "replace", fail_on_index_write)
        refresh_trends(corrected_commit)

    assert collect_sorted_rows(
        refresh_trends(corrected_commit).drop("org", "repo_name")
    ) == [(None, 1, 0, 1)]
