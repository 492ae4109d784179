"""Find time ranges that no extraction run covered, where commit history is incomplete."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgelens.functions.times import SECONDS_PER_DAY
from forgelens.operators.joins import join_skewed
from forgelens.plans.extraction.runs import get_latest_runs, get_repos_in_scope
from forgelens.schemas import REPO_KEYS, SNAPSHOT_KEYS
from forgelens.sources.tables import read_commits, read_runs


def coverage_gaps(runs: DataFrame, raw_commits: DataFrame) -> DataFrame:
    """Return each repository's gaps between the commit windows of the runs that included it.

    A window spans from ``since`` to the run's start time. A skipped snapshot or a short window
    creates a gap, which a later run with a longer window can backfill.
    """
    runs = get_latest_runs(runs)
    commit_windows = join_skewed(
        get_repos_in_scope(runs, raw_commits),
        runs.select(*SNAPSHOT_KEYS, "started_at"),
        SNAPSHOT_KEYS,
    )
    preceding_rows = (
        Window.partitionBy(REPO_KEYS)
        .orderBy("since", "started_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        commit_windows.filter("since <= started_at")
        .select(
            *REPO_KEYS,
            F.max("started_at").over(preceding_rows).alias("gap_start"),
            F.col("since").alias("gap_end")
        )
        .filter("gap_start < gap_end")
        .withColumn(
            "gap_days",
            (F.unix_seconds("gap_end") - F.unix_seconds("gap_start")) / SECONDS_PER_DAY,
        )
    )


def query_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's commit coverage gaps, so missing data is not mistaken for inactivity."""
    return coverage_gaps(read_runs(spark, data_dir), read_commits(spark, data_dir))
