"""Tests that sketch-based estimates stay within their stated error bounds."""

from collections import Counter, defaultdict
from itertools import pairwise

from pyspark.sql import functions as F

from forgelens.catalog import read_module_sql
from forgelens.plans.activity import estimates
from tests.compare import collect_sorted_rows, run_sql, select
from tests.records import commit, make_input_df


def make_logins_df(spark, num_rows: int, login_col):
    return spark.range(num_rows).select(
        F.lit("acme").alias("org"),
        F.date_from_unix_date((F.col("id") % 3).cast("int")).alias("extract_date"),
        F.struct(login_col.cast("string").alias("login")).alias("author"),
    )


def test_active_authors(spark, data_dir):
    exact_counts = {
        row[:2]: row[2:]
        for row in run_sql(
            data_dir, read_module_sql(estimates, "exact_active_authors")
        )[1]
    }
    actual = collect_sorted_rows(estimates.query_approx_active_authors(spark, data_dir))

    assert len(actual) == len(exact_counts)
    for level, org, extract_date, record_count, approx_authors in actual:
        exact_records, exact_authors = exact_counts[org, extract_date]
        assert level == ("snapshot" if extract_date else "org" if org else "all")
        assert record_count == exact_records and abs(
            approx_authors - exact_authors
        ) <= max(2, 0.05 * exact_authors)


def test_sketches_merge_across_loads_with_bounded_size(spark, warehouse):
    estimates.store_author_sketches(
        make_logins_df(spark, 600_000, F.col("id") % 200_000), warehouse
    )
    sketches_df = estimates.store_author_sketches(
        make_input_df(spark, "raw_commits", [commit("a", None, org="quiet")]), warehouse
    )

    author_counts = dict(
        collect_sorted_rows(
            estimates.active_authors(sketches_df).filter("level = 'org'"),
            "org",
            "approx_authors",
        )
    )
    assert (
        abs(author_counts["acme"] - 200_000) <= 10_000 and author_counts["quiet"] == 0
    )
    assert all(
        len(sketch) < 20_000
        for (sketch,) in collect_sorted_rows(sketches_df, "authors")
    )


def test_commit_gaps(spark, data_dir):
    sql = """
        SELECT org, list(commit_timestamp) FROM history WHERE commit_timestamp IS NOT NULL GROUP BY org, repo_name
    """
    gaps = defaultdict(list)
    for org, timestamps in select(data_dir, sql):
        for earlier, later in pairwise(sorted(timestamps)):
            gaps[org].append((later - earlier).total_seconds())
            gaps[None].append((later - earlier).total_seconds())
    actual = collect_sorted_rows(estimates.query_approx_commit_gaps(spark, data_dir))

    assert {org: count for org, count, *_ in actual} == {
        org: len(values) for org, values in gaps.items()
    }
    for org, count, *quantiles in actual:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in gaps[org]
            assert (
                sum(gap < estimate for gap in gaps[org])
                <= (probability + 0.002) * count
            )
            assert (
                sum(gap <= estimate for gap in gaps[org])
                >= (probability - 0.002) * count
            )


def test_frequent_authors(spark, data_dir):
    counts = Counter(
        login
        for (login,) in select(data_dir, "SELECT author_login FROM commit_records")
    )
    del counts[None]
    expected = [
        (login, count, counts.total())
        for login, count in counts.items()
        if count >= 0.0015 * counts.total()
    ]
    assert collect_sorted_rows(
        estimates.query_approx_frequent_authors(spark, data_dir)
    ) == sorted(expected)


def test_frequent_authors_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1_000
    login_col = (
        F.when(bucket < 333, -1)
        .when(bucket < 335, -2)
        .when(F.col("id") % 2_000 == 999, -3)
        .otherwise(F.col("id"))
    )
    actual = collect_sorted_rows(
        estimates.frequent_authors(make_logins_df(spark, 1_000_000, login_col))
    )

    assert [(login, total) for login, _, total in actual] == [
        ("-1", 1_000_000),
        ("-2", 1_000_000),
    ]
    assert all(
        abs(row[1] - exact_count) <= 300
        for row, exact_count in zip(actual, (333_000, 2_000))
    )
