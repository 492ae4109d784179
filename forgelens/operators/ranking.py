"""Ranking within groups without sorting an entire group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgelens.operators.joins import join_skewed
from forgelens.sources.scratch import materialize

Order = Sequence[Column | str]

_MAP_SIDE_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row for each key in the given sort order."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


def map_side_limit(spark: SparkSession) -> int:
    """Return the largest limit that :func:`top_per_group` can apply before the shuffle."""
    return int(spark.conf.get(_MAP_SIDE_LIMIT_SETTING))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based row number in ``rank_col``.

    Spark applies small limits map-side, so few rows of a skewed group are shuffled.
    Larger limits fall back to :func:`number_rows`.
    """
    if limit <= map_side_limit(df.sparkSession):
        ranked = df.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        ranked = number_rows(df, keys, order_by, rank_col)
    return ranked.filter(F.col(rank_col) <= limit).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    rank_col: str,
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Assign 1-based row numbers within groups of any size.

    Rows are range-partitioned by ``keys`` and ``order_by``, which spreads a large group over consecutive
    partitions. Each partition numbers its rows locally, and a window over just the partition sizes
    gives its offset. The partitions are materialized first, because Spark derives range boundaries from
    a sample and both steps must see the same boundaries.

    ``totals`` maps additional output column names to the input columns to sum over each group.
    """
    totals = totals or {}
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        ),
        "slices",
    )
    partition_stats = partitioned.groupBy(*keys, "_slice").agg(
        F.count("*").alias("_size"),
        F.max("_serial").alias("_last_serial"),
        *(
            F.sum(source_col).alias(total_col)
            for total_col, source_col in totals.items()
        ),
    )
    group_window = Window.partitionBy(*keys)
    offsets = partition_stats.select(
        *keys,
        "_slice",
        (
            F.sum("_size").over(group_window.orderBy("_slice")) - F.col("_last_serial")
        ).alias("_shift"),
        *(F.sum(total_col).over(group_window).alias(total_col) for total_col in totals),
    )
    return join_skewed(partitioned, offsets, [*keys, "_slice"]).select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(rank_col), *totals
    )
