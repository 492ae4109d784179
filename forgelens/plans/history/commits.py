"""One lasting commit history out of overlapping snapshots, and weekly trends kept current from it.

A commit is an organisation, repository and sha. It comes in every snapshot whose window covers it,
and its account may differ between them; the newest snapshot has the last word, even if that is null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.operators.joins import join_skewed
from forgelens.plans.history.snapshots import (
    split_off_last_day,
    split_off_latest_snapshot,
)
from forgelens.plans.layers.gold import activity_week
from forgelens.plans.layers.silver import select_distinct_commits, flatten_commits
from forgelens.schemas import COMMIT_KEYS, REPO_KEYS
from forgelens.sources.scratch import materialize, scratch_path
from forgelens.sources.stored_table import StoredTable
from forgelens.sources.tables import read_commits

# sha comes first because Spark sorts on a prefix of the first key, and a sha prefix resolves nearly every comparison.
HISTORY_COMMIT_KEYS = ["sha", *REPO_KEYS]

_REPO_WEEK_KEYS = [*REPO_KEYS, "activity_week"]
_STORED_VALUE_COLUMNS = [
    "author_login",
    "author_id",
    "commit_author_email",
    "commit_timestamp",
    "message",
]


def commit_history(raw_commits: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return one flattened row per commit, taken from its latest snapshot (``last_seen``).

    ``extra_columns`` are computed from the raw record, so a job that derives a value from the message
    shuffles only that value. Unused columns are pruned from the scan.
    """
    return get_latest_records(
        flatten_commits(raw_commits, *extra_columns).withColumnRenamed(
            "extract_date", "last_seen"
        )
    )


def read_history(
    spark: SparkSession, data_dir: str, *extra_columns: Column
) -> DataFrame:
    """Build the :func:`commit_history` from the input tables in ``data_dir``."""
    return commit_history(read_commits(spark, data_dir), *extra_columns)


def get_latest_records(observations: DataFrame) -> DataFrame:
    """Deduplicate commits, keeping the row with the latest ``last_seen``."""
    value_columns = [
        name for name in observations.columns if name not in (*COMMIT_KEYS, "last_seen")
    ]
    return observations.groupBy(HISTORY_COMMIT_KEYS).agg(
        *map(_newest, value_columns), F.max("last_seen").alias("last_seen")
    )


def merge_commits(raw_commits: DataFrame, warehouse: str) -> DataFrame:
    """Upsert snapshots into the commit history table and return the full table.

    Each commit stores its snapshot dates, so the merge is idempotent and accepts out-of-order snapshots.
    """
    schema = (
        "org string, repo_name string, sha string, author_login string, author_id bigint, "
        "commit_author_email string, commit_timestamp timestamp, message string, seen_on array<date>"
    )
    table = StoredTable(
        raw_commits.sparkSession,
        f"{warehouse}/commit_history",
        COMMIT_KEYS,
        schema,
        bucketed=True,
    )
    incoming = flatten_commits(raw_commits).withColumnRenamed(
        "extract_date", "last_seen"
    )
    existing = table.lookup(incoming)
    observations = existing.withColumn("last_seen", F.explode("seen_on")).unionByName(
        incoming, allowMissingColumns=True
    )
    seen_on = F.array_sort(F.collect_set("last_seen")).alias("seen_on")
    table.replace(
        observations.groupBy(HISTORY_COMMIT_KEYS).agg(
            *map(_newest, _STORED_VALUE_COLUMNS), seen_on
        )
    )
    return table.read().select(
        *COMMIT_KEYS,
        *_STORED_VALUE_COLUMNS,
        F.array_min("seen_on").alias("first_seen"),
        F.array_max("seen_on").alias("last_seen"),
        F.array_size("seen_on").cast("long").alias("snapshot_count"),
    )


def commit_and_author_counts() -> list[Column]:
    """Return aggregate expressions counting commits, distinct authors and unattributed commits."""
    return [
        F.count("*").alias("commit_count"),
        F.count_distinct("author_login").alias("author_count"),
        F.count_if(F.isnull("author_login")).alias("unattributed_count"),
    ]


def refresh_weekly_trends(commits: DataFrame, warehouse: str) -> DataFrame:
    """Merge snapshots of cleaned commits into the weekly table, recomputing only the affected weeks.

    Distinct author counts are not additive, so a narrow commit index is stored alongside the aggregates.
    The index is written last so that a retry can still find the previous week of a commit that moved.
    """
    spark = commits.sparkSession
    index_table = StoredTable(
        spark,
        f"{warehouse}/commit_weeks",
        COMMIT_KEYS,
        "org string, repo_name string, sha string, author_login string, activity_week timestamp, last_seen date",
        bucketed=True,
    )
    trends_table = StoredTable(
        spark,
        f"{warehouse}/weekly_history",
        _REPO_WEEK_KEYS,
        "org string, repo_name string, activity_week timestamp, "
        "commit_count bigint, author_count bigint, unattributed_count bigint",
    )
    incoming = commits.select(
        *COMMIT_KEYS,
        "author_login",
        activity_week(),
        F.col("extract_date").alias("last_seen"),
    )
    existing = materialize(index_table.lookup(incoming), "commits")
    merged = materialize(get_latest_records(existing.unionByName(incoming)), "commits")
    affected_weeks = materialize(
        existing.unionByName(merged).select(_REPO_WEEK_KEYS).distinct(), "weeks"
    )
    indexed_commits = index_table.lookup(affected_weeks, on=REPO_KEYS)
    unchanged = join_skewed(
        indexed_commits, affected_weeks, _REPO_WEEK_KEYS, "left_semi"
    ).join(merged, COMMIT_KEYS, "left_anti")
    trends_table.replace(
        unchanged.unionByName(merged)
        .groupBy(_REPO_WEEK_KEYS)
        .agg(*commit_and_author_counts()),
        clear=affected_weeks,
    )
    index_table.replace(merged)
    return trends_table.read()


def query_merge_commit_history(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build the commit history from the earlier snapshots, then upsert the last day's."""
    warehouse = warehouse or scratch_path(spark, "warehouse")
    earlier, latest = split_off_last_day(read_commits(spark, data_dir))
    merge_commits(earlier, warehouse)
    return merge_commits(latest, warehouse)


def query_refresh_weekly_trends(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build weekly trends from the earlier snapshots, then refresh them with each organisation's latest."""
    warehouse = warehouse or scratch_path(spark, "warehouse")
    commits = select_distinct_commits(
        read_commits(spark, data_dir), "author_login", "commit_timestamp"
    )
    earlier, latest = split_off_latest_snapshot(materialize(commits, "commits"))
    refresh_weekly_trends(earlier, warehouse)
    return refresh_weekly_trends(latest, warehouse)


def _newest(name: str) -> Column:
    return F.max_by(name, "last_seen").alias(name)
