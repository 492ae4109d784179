"""Exact commit counts over time, updated incrementally across snapshots.

Structured Streaming does not support distinct aggregations, so each job deduplicates by sha within
each group and then counts. Only the groups that a micro-batch changes are written.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forgelens.defaults import WINDOW_DAYS
from forgelens.plans.layers.gold import (
    activity_week,
    filter_attributed_commits,
    label_first_weeks,
)
from forgelens.plans.layers.silver import flatten_commits
from forgelens.schemas import REPO_KEYS
from forgelens.sources.scratch import scratch_path
from forgelens.sources.stored_table import StoredTable
from forgelens.sources.tables import stream_table
from forgelens.streaming.dedup import deduplicate_rows
from forgelens.streaming.runner import await_all, start_update_stream

_REPO_AUTHOR_KEYS = [*REPO_KEYS, "author_login"]

# Spark aligns windows to 1 January 1970, four days before a Monday; offset them to end on Mondays.
_WINDOW_OFFSET_DAYS = (4 - WINDOW_DAYS) % 7


def weekly_table(spark: SparkSession, warehouse: str) -> StoredTable:
    """Return the table of commit counts per repository and week. Commits without a timestamp have a null week."""
    schema = (
        "org string, repo_name string, activity_week timestamp, commit_count bigint"
    )
    return StoredTable(
        spark, f"{warehouse}/live_weekly_trends", [*REPO_KEYS, "activity_week"], schema
    )


def trailing_table(spark: SparkSession, warehouse: str) -> StoredTable:
    """Return the table of commit counts per repository for the 30 days before each Monday."""
    schema = "org string, repo_name string, window_end timestamp, window_start timestamp, commit_count_30d bigint"
    return StoredTable(
        spark, f"{warehouse}/live_trailing_activity", [*REPO_KEYS, "window_end"], schema
    )


def timeline_table(spark: SparkSession, warehouse: str) -> StoredTable:
    """Return the table of weekly activity per repository and author, labelled new or returning."""
    schema = (
        "org string, repo_name string, author_login string, activity_week timestamp, weekly_commit_count bigint, "
        "first_active_week timestamp, contributor_status string"
    )
    return StoredTable(
        spark,
        f"{warehouse}/live_contributor_timeline",
        _REPO_AUTHOR_KEYS,
        schema,
        bucketed=True,
    )


def start_weekly_trends(
    raw_commits: DataFrame, warehouse: str, interval: str | None = None
) -> StreamingQuery:
    """Start the streaming query that updates :func:`weekly_table`."""
    table = weekly_table(raw_commits.sparkSession, warehouse)
    weekly_counts = _count_distinct_commits(
        flatten_commits(raw_commits).select("*", activity_week()),
        table.keys,
        "commit_count",
    )
    return start_update_stream(
        weekly_counts, table.replace_once, warehouse, "weekly_trends", interval
    )


def start_trailing_activity(
    raw_commits: DataFrame, warehouse: str, interval: str | None = None
) -> StreamingQuery:
    """Start the streaming query that updates :func:`trailing_table`. Each dated commit is in four or five windows."""
    table = trailing_table(raw_commits.sparkSession, warehouse)
    window = F.window(
        "commit_timestamp",
        f"{WINDOW_DAYS} days",
        "7 days",
        f"{_WINDOW_OFFSET_DAYS} days",
    )
    commits = flatten_commits(raw_commits).withColumn("window", window)
    commits = commits.withColumns(
        {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    )
    window_counts = _count_distinct_commits(
        commits, [*table.keys, "window_start"], "commit_count_30d"
    )
    return start_update_stream(
        window_counts, table.replace_once, warehouse, "trailing_activity", interval
    )


def start_contributor_timeline(
    raw_commits: DataFrame, warehouse: str, interval: str | None = None
) -> StreamingQuery:
    """Start the streaming query that updates :func:`timeline_table`.

    A late-arriving commit can change an author's first active week, so all of their weeks are relabelled.
    """
    table = timeline_table(raw_commits.sparkSession, warehouse)
    author_week_keys = [*_REPO_AUTHOR_KEYS, "activity_week"]

    def upsert_timeline(updates_df: DataFrame, batch_id: int) -> None:
        existing_df = table.lookup(updates_df).select(updates_df.columns)
        # Counts never decrease, so the maximum of the existing and updated counts is the latest.
        latest_count = F.max("weekly_commit_count").alias("weekly_commit_count")
        merged_df = (
            existing_df.unionByName(updates_df)
            .groupBy(author_week_keys)
            .agg(latest_count)
        )
        table.replace_once(label_first_weeks(merged_df, _REPO_AUTHOR_KEYS), batch_id)

    commits = filter_attributed_commits(flatten_commits(raw_commits)).select(
        "*", activity_week()
    )
    weekly_counts = _count_distinct_commits(
        commits, author_week_keys, "weekly_commit_count"
    )
    return start_update_stream(
        weekly_counts, upsert_timeline, warehouse, "contributor_timeline", interval
    )


def query_stream_weekly_trends(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Process all available commit records and return weekly commit counts per repository."""
    warehouse = warehouse or scratch_path(spark, "warehouse")
    await_all(
        start_weekly_trends(stream_table(spark, data_dir, "raw_commits"), warehouse)
    )
    return weekly_table(spark, warehouse).read()


def query_stream_trailing_activity(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Process all available commit records and return commit counts over 30-day windows that slide weekly."""
    warehouse = warehouse or scratch_path(spark, "warehouse")
    await_all(
        start_trailing_activity(stream_table(spark, data_dir, "raw_commits"), warehouse)
    )
    return trailing_table(spark, warehouse).read()


def query_stream_contributor_timeline(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Process all available commit records and return each week's new and returning contributors."""
    warehouse = warehouse or scratch_path(spark, "warehouse")
    await_all(
        start_contributor_timeline(
            stream_table(spark, data_dir, "raw_commits"), warehouse
        )
    )
    return timeline_table(spark, warehouse).read()


def _count_distinct_commits(
    commits: DataFrame, group_keys: Sequence[str], count_column: str
) -> DataFrame:
    return (
        deduplicate_rows(commits.select(*group_keys, "sha"))
        .groupBy(*group_keys)
        .agg(F.count("*").alias(count_column))
    )
