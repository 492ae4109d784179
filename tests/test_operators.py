"""Compare the ranking, pagination, join and sessionization operators with plain Python results."""

from datetime import UTC, date, datetime, timedelta
from itertools import batched
from random import Random

import pytest
from pyspark.sql import functions as F

from forgelens.operators.joins import join_as_of, join_skewed
from forgelens.operators.paging import collect_pages, rank_records
from forgelens.operators.ranking import number_rows, top_per_group
from forgelens.operators.sessions import with_session_start
from tests.compare import sort_rows, collect_sorted_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def scores() -> list[tuple]:
    """Return rows with skewed group keys, including a null key, and mostly tied scores."""
    rng = Random(1)
    return [
        (rng.choice(["hot"] * 6 + ["a", "z", None]), rng.choice([1, 1, 1, 2, 9]), n)
        for n in range(3_000)
    ]


def rank_within_groups(scores: list[tuple]) -> list[tuple]:
    sorted_rows = sorted(scores, key=lambda row: (-row[1], row[2]))
    groups = [
        [row for row in sorted_rows if row[0] == key]
        for key in {row[0] for row in scores}
    ]
    return sort_rows(
        (*row, rank) for group in groups for rank, row in enumerate(group, 1)
    )


def test_numbers_rows_across_partitions(spark, configure, scores):
    configure(NO_COALESCE_CONF)
    df = spark.createDataFrame(scores, "key string, score long, id long")
    numbered_df = number_rows(
        df, ["key"], [F.desc("score"), "id"], "place", totals={"total": "score"}
    )

    assert collect_sorted_rows(numbered_df.drop("total")) == rank_within_groups(scores)
    expected_totals = {
        (key, sum(row[1] for row in scores if row[0] == key))
        for key in ("hot", "a", "z", None)
    }
    assert set(collect_sorted_rows(numbered_df, "key", "total")) == expected_totals


@pytest.mark.parametrize("limit", [0, 3, 1_500])
def test_top_per_group_with_small_and_large_limits(spark, scores, limit):
    df = spark.createDataFrame(scores, "key string, score long, id long")
    top_df = top_per_group(df, ["key"], [F.desc("score"), "id"], limit, "place")
    assert collect_sorted_rows(top_df) == [
        row for row in rank_within_groups(scores) if row[-1] <= limit
    ]


def test_pagination_preserves_order_and_duplicates(spark):
    positions = [*range(-5, 60), *[7] * 23, 30, 30]
    Random(2).shuffle(positions)
    records_df = spark.createDataFrame(
        [("k", n, f"r{n}") for n in positions],
        "key string, position long, record string",
    )
    ranked_df = rank_records(
        records_df, ["key"], F.floor(F.col("position") / 8), F.col("position")
    )

    expected = [
        (page, [f"r{n}" for n in chunk])
        for page, chunk in enumerate(batched(sorted(positions), 10), 1)
    ]
    assert (
        collect_sorted_rows(
            collect_pages(ranked_df, ["key"], page_size=10), "page", "records"
        )
        == expected
    )


def test_skewed_join_matches_null_keys(spark):
    facts_df = spark.createDataFrame(
        [("a", 1), (None, 2), ("b", 3)], "key string, fact int"
    )
    lookup_df = spark.createDataFrame(
        [("a", "A"), (None, "none")], "key string, label string"
    )
    assert collect_sorted_rows(join_skewed(facts_df, lookup_df, ["key"], "left")) == [
        (None, 2, "none"),
        ("a", 1, "A"),
        ("b", 3, None),
    ]


@pytest.mark.parametrize("backdate_first, earliest", [(False, None), (True, "old")])
def test_as_of_join_selects_version_effective_on_fact_date(
    spark, backdate_first, earliest
):
    fact_rows = [("k", date(2026, 1, day)) for day in (1, 2, 4, 5, 9)]
    facts_df = spark.createDataFrame(
        [*fact_rows, ("other", date(2026, 1, 9))], "key string, day date"
    )
    versions = [("k", date(2026, 1, 2), "old"), ("k", date(2026, 1, 5), "new")]
    versions = spark.createDataFrame(versions, "key string, start date, label string")

    joined_df = join_as_of(
        facts_df,
        versions,
        ["key"],
        at="day",
        since="start",
        backdate_first=backdate_first,
    )
    assert [label for _, _, label in collect_sorted_rows(joined_df)] == [
        earliest,
        "old",
        "old",
        "new",
        "new",
        None,
    ]


def test_gap_equal_to_timeout_continues_session(spark):
    base_time = datetime(1969, 12, 31, 23, 58)
    expected_starts = {0: 0, 59: 0, 119: 0, 180: 180, 181: 180, 241: 180, 900: 900}
    events = [
        ("k", base_time.replace(tzinfo=UTC) + timedelta(seconds=offset))
        for offset in expected_starts
    ]
    sessions_df = with_session_start(
        spark.createDataFrame(events, "key string, at timestamp"), ["key"], "at", 60
    )

    actual = collect_sorted_rows(sessions_df, "at", "session_start")
    assert {
        (event_time - base_time).seconds: (start - base_time).seconds
        for event_time, start in actual
    } == expected_starts
