"""Data quality checks for duplicate, late-arriving and removed commits and for invalid commit timestamps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.defaults import WINDOW_DAYS
from forgelens.functions.times import utc_day
from forgelens.operators.joins import join_skewed
from forgelens.plans.history.commits import HISTORY_COMMIT_KEYS, commit_history
from forgelens.plans.history.snapshots import build_snapshot_sequence
from forgelens.plans.layers.silver import dedup_commits, flatten_commits
from forgelens.schemas import COMMIT_KEYS, REPO_KEYS, SNAPSHOT_KEYS, SNAPSHOT_REPO_KEYS
from forgelens.sources.scratch import scratch_path
from forgelens.sources.stored_table import StoredTable
from forgelens.sources.tables import read_commits


def duplicate_commits(raw_commits: DataFrame) -> DataFrame:
    """Find commits with duplicate records, separating snapshot overlap from ``paging_repeats`` within a snapshot."""
    login = F.col("author.login")
    has_multiple_logins = ~F.min(login).eqNullSafe(F.max(login))
    is_login_partly_null = F.count(login).between(1, F.count("*") - 1)
    commits = raw_commits.groupBy(HISTORY_COMMIT_KEYS).agg(
        F.count("*").alias("record_count"),
        F.array_size(F.collect_set("extract_date"))
        .cast("long")
        .alias("snapshot_count"),
        (has_multiple_logins | is_login_partly_null).alias("account_changed"),
    )
    paging_repeats = (F.col("record_count") - F.col("snapshot_count")).alias(
        "paging_repeats"
    )
    duplicates = commits.filter(F.col("record_count") > 1)
    return duplicates.select(
        *COMMIT_KEYS,
        "record_count",
        "snapshot_count",
        paging_repeats,
        "account_changed",
    )


def timestamp_rejection_reason(window_days: int = WINDOW_DAYS) -> Column:
    """Return the reason a commit's timestamp is invalid for its snapshot, or null if it is valid."""
    age_in_days = F.datediff("extract_date", utc_day("commit_timestamp"))
    return (
        F.when(F.isnull("raw_date"), "missing")
        .when(F.isnull("commit_timestamp"), "unreadable")
        .when(age_in_days < 0, "future")
        .when(age_in_days > window_days, "before_window")
    )


def quarantine_commit_times(
    raw_commits: DataFrame, warehouse: str, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Write each snapshot's commits to ``accepted_commits`` or ``rejected_commits`` and return the rejected rows."""
    records = flatten_commits(
        raw_commits, F.col("commit.author.date").alias("raw_date")
    )
    classified = records.withColumn("reason", timestamp_rejection_reason(window_days))

    def write_commits(table_name: str, commits: DataFrame) -> DataFrame:
        table = StoredTable(
            commits.sparkSession, f"{warehouse}/{table_name}", SNAPSHOT_KEYS
        )
        return table.replace(
            dedup_commits(commits), clear=raw_commits.select(SNAPSHOT_KEYS).distinct()
        )

    write_commits(
        "accepted_commits",
        classified.filter(F.isnull("reason")).drop("raw_date", "reason"),
    )
    return write_commits("rejected_commits", classified.filter(F.isnotnull("reason")))


def late_commits(raw_commits: DataFrame) -> DataFrame:
    """Find late-arriving commits, which were missing from a repository snapshot taken after they were authored."""
    records = flatten_commits(raw_commits)
    first_records = records.groupBy(COMMIT_KEYS).agg(
        F.min_by("commit_timestamp", "extract_date").alias("commit_timestamp"),
        F.min("extract_date").alias("first_seen"),
    )
    commit_date = utc_day("commit_timestamp")
    days_late = F.datediff("first_seen", commit_date)
    snapshot_dates = raw_commits.groupBy(REPO_KEYS).agg(
        F.collect_set("extract_date").alias("fetched_on")
    )
    missed_dates = F.filter(
        "fetched_on", lambda day: (day > commit_date) & (day < F.col("first_seen"))
    )
    return (
        join_skewed(first_records.filter(days_late > 1), snapshot_dates, REPO_KEYS)
        .withColumns(
            {
                "missed_snapshots": F.array_size(missed_dates).cast("long"),
                "days_late": days_late,
            }
        )
        .filter(F.col("missed_snapshots") > 0)
        .drop("fetched_on")
    )


def vanished_commits(
    raw_commits: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Find commits missing from their repository's next snapshot despite falling within its lookback window."""
    next_snapshots = build_snapshot_sequence(raw_commits, REPO_KEYS).select(
        *REPO_KEYS,
        F.col("extract_date").alias("last_seen"),
        F.col("next_date").alias("missing_from"),
    )
    commit_date = utc_day("commit_timestamp")
    return (
        join_skewed(
            commit_history(raw_commits), next_snapshots, [*REPO_KEYS, "last_seen"]
        )
        .filter(
            (commit_date <= F.col("last_seen"))
            & (F.datediff("missing_from", commit_date) < window_days)
        )
        .select(
            *COMMIT_KEYS,
            "author_login",
            "commit_timestamp",
            "last_seen",
            "missing_from",
        )
    )


def query_duplicate_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commits fetched more than once and whether their account changed between fetches."""
    return duplicate_commits(read_commits(spark, data_dir))


def query_quarantine_commit_times(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Quarantine commits with a missing, unparseable or out-of-window timestamp and return them with the reason."""
    rejected = quarantine_commit_times(
        read_commits(spark, data_dir), warehouse or scratch_path(spark, "warehouse")
    )
    return rejected.select(
        *SNAPSHOT_REPO_KEYS, "sha", "raw_date", "commit_timestamp", "reason"
    )


def query_late_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commits pushed long after they were authored, which show how far back reports get revised."""
    return late_commits(read_commits(spark, data_dir))


def query_vanished_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commits removed between snapshots, which indicate history rewritten by a force push."""
    return vanished_commits(read_commits(spark, data_dir))
