"""Running data quality counts for the commit stream, with alerts for commits missing a timestamp."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forgelens.operators.joins import union_by_name
from forgelens.plans.layers.silver import SNAPSHOT_COMMIT_KEYS, flatten_commits
from forgelens.schemas import SNAPSHOT_REPO_KEYS
from forgelens.sources.scratch import scratch_path
from forgelens.sources.stored_table import StoredTable
from forgelens.sources.tables import stream_table
from forgelens.streaming.runner import await_all, start_update_stream

_KEY_SCHEMA = "org string, extract_date date, repo_name string"
_COUNT_COLUMNS = [
    "record_count",
    "commit_count",
    "duplicate_keys",
    "undated_commits",
    "unattributed_commits",
]


def count_table(spark: SparkSession, warehouse: str) -> StoredTable:
    """Return the table of running counts per snapshot and repository."""
    schema = f"{_KEY_SCHEMA}, {', '.join(f'{name} bigint' for name in _COUNT_COLUMNS)}, alert boolean"
    return StoredTable(
        spark,
        f"{warehouse}/live_quality_counts",
        SNAPSHOT_REPO_KEYS,
        schema,
        bucketed=True,
    )


def alert_table(spark: SparkSession, warehouse: str) -> StoredTable:
    """Return the alert table: one row per snapshot and repository, from the batch with its first undated commit."""
    schema = f"{_KEY_SCHEMA}, undated_commits bigint, batch_id bigint"
    return StoredTable(
        spark, f"{warehouse}/live_quality_alerts", SNAPSHOT_REPO_KEYS, schema
    )


def start_quality_monitor(
    raw_commits: DataFrame, warehouse: str, interval: str | None = None
) -> StreamingQuery:
    """Start the query that maintains :func:`count_table` and :func:`alert_table`.

    The stream aggregates statistics per commit. When they change, the old values are subtracted from
    the repository's counts and the new ones added, which avoids recounting large repositories.
    """
    spark = raw_commits.sparkSession
    counts = count_table(spark, warehouse)
    alerts = alert_table(spark, warehouse)
    schema = f"{_KEY_SCHEMA}, sha string, records bigint, is_undated boolean, is_unattributed boolean"
    stats_table = StoredTable(
        spark,
        f"{warehouse}/live_quality_tallies",
        [*SNAPSHOT_REPO_KEYS, "sha"],
        schema,
        bucketed=True,
    )

    def update_counts_and_alerts(batch_df: DataFrame, batch_id: int) -> None:
        previous_stats = stats_table.lookup(batch_df, before=batch_id)
        previous_counts = counts.lookup(batch_df, before=batch_id)
        grouped_counts = union_by_name(
            [
                previous_counts,
                _compute_count_deltas(previous_stats, -1),
                _compute_count_deltas(batch_df, 1),
            ]
        ).groupBy(SNAPSHOT_REPO_KEYS)
        updated_counts = grouped_counts.agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
        counts.replace_once(
            updated_counts.withColumn("alert", F.col("undated_commits") > 0), batch_id
        )
        stats_table.replace_once(batch_df, batch_id)
        new_alerts = (
            counts.lookup(batch_df)
            .filter("alert")
            .join(alerts.lookup(batch_df), SNAPSHOT_REPO_KEYS, "left_anti")
        )
        alerts.replace_once(
            new_alerts.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id
        )

    records = flatten_commits(raw_commits)
    commit_stats = records.groupBy(SNAPSHOT_COMMIT_KEYS).agg(
        F.count("*").alias("records"),
        F.bool_or(F.isnull("commit_timestamp")).alias("is_undated"),
        F.bool_or(F.isnull("author_login")).alias("is_unattributed"),
    )
    return start_update_stream(
        commit_stats, update_counts_and_alerts, warehouse, "quality_monitor", interval
    )


def query_stream_quality_monitor(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Process all available commits and return duplicate, undated and unattributed counts per repository."""
    warehouse = warehouse or scratch_path(spark, "warehouse")
    await_all(
        start_quality_monitor(stream_table(spark, data_dir, "raw_commits"), warehouse)
    )
    return count_table(spark, warehouse).read()


def _compute_count_deltas(commit_stats: DataFrame, sign: int) -> DataFrame:
    """Return each commit's contribution to the counts, negated when ``sign`` is -1."""
    record_count = F.col("records")
    metrics = (
        record_count,
        F.lit(1),
        record_count > 1,
        F.col("is_undated"),
        F.col("is_unattributed"),
    )
    return commit_stats.select(
        *SNAPSHOT_REPO_KEYS,
        *(
            (sign * metric.cast("long")).alias(name)
            for metric, name in zip(metrics, _COUNT_COLUMNS)
        ),
    )
