"""Approximate aggregates over all records, computed with mergeable sketches of bounded size."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgelens.functions.times import SECONDS_PER_DAY
from forgelens.plans.history.commits import read_history
from forgelens.schemas import REPO_KEYS, SNAPSHOT_KEYS
from forgelens.sources.scratch import materialize, scratch_path
from forgelens.sources.stored_table import StoredTable
from forgelens.sources.tables import read_commits

# 2**14 registers: about 8 KB for a standard error of 0.8%.
_LOG_REGISTERS = 14
_LEVELS = ["snapshot", "org", "all"]

_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
_QUANTILE_STEPS = 1_000
_QUANTILE_ACCURACY = 2_000

_TRACKED_LOGINS = 10_000
_SKETCH_GROUPS = 256


def store_author_sketches(raw_commits: DataFrame, warehouse: str) -> DataFrame:
    """Store a HyperLogLog sketch of author logins for each snapshot, and return all stored sketches."""
    schema = "org string, extract_date date, record_count bigint, authors binary"
    table = StoredTable(
        raw_commits.sparkSession, f"{warehouse}/author_sketches", SNAPSHOT_KEYS, schema
    )
    # The sketch ignores empty strings, so prefix logins with "@" to ensure they are counted.
    sketch = F.hll_sketch_agg(F.concat(F.lit("@"), "author.login"), _LOG_REGISTERS)
    table.replace(
        raw_commits.groupBy(SNAPSHOT_KEYS).agg(
            F.count("*").alias("record_count"), sketch.alias("authors")
        )
    )
    return table.read()


def active_authors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct logins per snapshot, per organisation and overall, using only the sketches."""
    totals = sketches.rollup(SNAPSHOT_KEYS).agg(
        F.lit(_LEVELS)[F.bit_count(F.grouping_id())].alias("level"),
        F.sum("record_count").alias("record_count"),
        F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("approx_authors"),
    )
    return totals.select("level", *SNAPSHOT_KEYS, "record_count", "approx_authors")


def compute_commit_intervals(history: DataFrame) -> DataFrame:
    """Compute the ``seconds`` between consecutive commits to a repository, with each row's weight in ``times``.

    Timestamps are sorted within each day, which has a bounded number of distinct seconds. Intervals between days
    use only each day's first and last timestamp. Commits in the same second are counted as zero-length intervals.
    """
    epoch_seconds = F.unix_seconds("commit_timestamp")
    repo_days = materialize(
        history.dropna(subset=["commit_timestamp"])
        .groupBy(F.floor(epoch_seconds / SECONDS_PER_DAY).alias("day"), *REPO_KEYS)
        .agg(
            F.array_sort(F.collect_set(epoch_seconds)).alias("moments"),
            F.count("*").alias("commits"),
        ),
        "days",
    )
    timestamps = F.col("moments")
    unit_weight = F.lit(1).alias("times")
    intervals = F.transform(
        timestamps, lambda ts, index: ts - F.get(timestamps, index - 1)
    )
    previous_end = F.lag(F.array_max(timestamps)).over(
        Window.partitionBy(REPO_KEYS).orderBy("day")
    )
    intraday = repo_days.select(
        "org", F.explode(intervals).alias("seconds"), unit_weight
    )
    interday = repo_days.withColumn("start", timestamps[0]).select(
        "org", F.col("start") - previous_end, unit_weight
    )
    zero_intervals = repo_days.select(
        "org", F.lit(0), F.col("commits") - F.array_size(timestamps)
    )
    return (
        intraday.union(interday)
        .union(zero_intervals)
        .filter("seconds IS NOT NULL AND times > 0")
    )


def estimate_interval_quantiles(intervals: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 intervals per organisation and overall (null ``org``), within 0.2% rank error.

    The sketch does not support weights, so it is built from positive intervals only and each quantile
    is adjusted for the number of zeros.
    """
    percentile_grid = ", ".join(
        str(step / _QUANTILE_STEPS) for step in range(_QUANTILE_STEPS + 1)
    )
    summaries = intervals.rollup("org").agg(
        F.sum("times").alias("gap_count"),
        F.count_if(F.col("seconds") > 0).alias("positive"),
        F.percentile_approx(
            F.nullifzero("seconds"),
            F.expr(f"array({percentile_grid})"),
            _QUANTILE_ACCURACY,
        ).alias("grid"),
    )

    def estimate_quantile(q: float) -> Column:
        nonzero_rank = F.col("positive") - (1 - q) * F.col("gap_count")
        grid_index = F.round(nonzero_rank / F.col("positive") * _QUANTILE_STEPS).cast(
            "int"
        )
        return F.when(nonzero_rank > 0, F.col("grid")[grid_index]).otherwise(0)

    return summaries.select(
        "org",
        "gap_count",
        *(estimate_quantile(q).alias(name) for name, q in _QUANTILES.items()),
    )


def frequent_authors(raw_commits: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return logins estimated to account for at least ``min_share`` of all records with a non-null login.

    A frequent-items sketch avoids shuffling the logins, with an error below 0.03% of the records. Sketches
    are merged in two stages to keep the final task small regardless of the number of input partitions.
    """
    logins = raw_commits.select("author.login").dropna()
    max_tracked = F.lit(_TRACKED_LOGINS)
    partial_sketches = logins.groupBy(F.spark_partition_id() % _SKETCH_GROUPS).agg(
        F.call_function("approx_top_k_accumulate", F.col("login"), max_tracked).alias(
            "sketch"
        ),
        F.count("*").alias("records"),
    )
    # Group by a constant so empty input yields no rows; a global aggregate would emit a row with no sketch to read.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("records").alias("total_records"),
    )
    top_logins = F.call_function("approx_top_k_estimate", F.col("sketch"), max_tracked)
    estimates = merged.select(
        F.inline(top_logins).alias("author_login", "approx_records"), "total_records"
    )
    return estimates.filter(
        F.col("approx_records") >= min_share * F.col("total_records")
    )


def query_approx_active_authors(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report approximate distinct author counts per snapshot, per organisation and overall."""
    warehouse = warehouse or scratch_path(spark, "warehouse")
    return active_authors(
        store_author_sketches(read_commits(spark, data_dir), warehouse)
    )


def query_approx_commit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate median and tail intervals between commits to a repository."""
    return estimate_interval_quantiles(
        compute_commit_intervals(read_history(spark, data_dir))
    )


def query_approx_frequent_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accounts, mostly bots, with a significant estimated share of all commit records."""
    return frequent_authors(read_commits(spark, data_dir))
