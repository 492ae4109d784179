"""Resumable backfill of cleaned commits from historical snapshots."""

from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.operators.joins import join_skewed
from forgelens.plans.layers.silver import dedup_commits, flatten_commits
from forgelens.schemas import SNAPSHOT_KEYS
from forgelens.sources.scratch import materialize, scratch_path
from forgelens.sources.stored_table import StoredTable
from forgelens.sources.tables import read_commits

DATES_PER_LOAD = 31


def commit_table(spark: SparkSession, warehouse: str) -> StoredTable:
    """Return the table of cleaned commits, overwritten per snapshot and partitioned by extract date."""
    schema = (
        "org string, extract_date date, repo_name string, sha string, author_login string, author_id bigint, "
        "commit_author_name string, commit_author_email string, commit_timestamp timestamp, message string"
    )
    return StoredTable(
        spark,
        f"{warehouse}/snapshot_commits",
        SNAPSHOT_KEYS,
        schema,
        partition_by=["extract_date"],
    )


def ledger_table(spark: SparkSession, warehouse: str) -> StoredTable:
    """Return the backfill ledger: one row per completed snapshot, with its attempt number and load counts."""
    schema = "org string, extract_date date, attempt int, commit_count bigint, repo_count bigint, undated_count bigint"
    return StoredTable(spark, f"{warehouse}/backfill_ledger", SNAPSHOT_KEYS, schema)


def list_extract_dates(records: DataFrame) -> list[date]:
    """Return the sorted distinct extract dates. At most one row per day is collected to the driver."""
    return sorted(
        row.extract_date for row in records.select("extract_date").distinct().collect()
    )


def backfill(
    raw_commits: DataFrame,
    warehouse: str,
    attempt: int,
    max_dates: int | None = None,
    dates_per_load: int = DATES_PER_LOAD,
) -> DataFrame:
    """Load the snapshots missing from the ledger, oldest first, and return the ledger.

    A snapshot is recorded in the ledger only after its commits are written. If interrupted in between,
    it is reloaded, overwriting any partial output. ``max_dates`` limits the dates loaded in this attempt.
    """
    spark = raw_commits.sparkSession
    ledger = ledger_table(spark, warehouse)
    pending = materialize(
        raw_commits.select(SNAPSHOT_KEYS)
        .distinct()
        .join(ledger.read(), SNAPSHOT_KEYS, "left_anti"),
        "pending",
    )
    for dates in batched(list_extract_dates(pending)[:max_dates], dates_per_load):
        records = join_skewed(
            _filter_date_range(raw_commits, dates),
            _filter_date_range(pending, dates),
            SNAPSHOT_KEYS,
            "left_semi",
        )
        stored = commit_table(spark, warehouse).replace(
            dedup_commits(flatten_commits(records))
        )
        ledger.replace(_build_ledger_entries(stored, attempt))
    return ledger.read()


def query_backfill_snapshots(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Backfill the older half of the dates, resume with the rest, and return the ledger."""
    warehouse = warehouse or scratch_path(spark, "warehouse")
    raw_commits = read_commits(spark, data_dir)
    backfill(
        raw_commits,
        warehouse,
        attempt=1,
        max_dates=len(list_extract_dates(raw_commits)) // 2,
    )
    return backfill(raw_commits, warehouse, attempt=2)


def _filter_date_range(df: DataFrame, dates: Sequence[date]) -> DataFrame:
    return df.filter(F.col("extract_date").between(dates[0], dates[-1]))


def _build_ledger_entries(commits: DataFrame, attempt: int) -> DataFrame:
    return commits.groupBy(SNAPSHOT_KEYS).agg(
        F.lit(attempt).alias("attempt"),
        F.count("*").alias("commit_count"),
        F.count_distinct("repo_name").alias("repo_count"),
        F.count_if(F.isnull("commit_timestamp")).alias("undated_count"),
    )
