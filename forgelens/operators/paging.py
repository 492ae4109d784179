"""Pagination of ordered records within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def page_number(rank: Column, page_size: int) -> Column:
    """Return the 1-based page number of the record at the 1-based ``rank``."""
    return (F.floor((rank - 1) / page_size) + 1).cast("int")


def position_on_page(rank: Column, page_size: int) -> Column:
    """Return the 1-based position of the record at ``rank`` within its page."""
    return ((rank - 1) % page_size + 1).cast("int")


def rank_in_small_groups(
    records: DataFrame, keys: Sequence[str], order_by: Column
) -> DataFrame:
    """Add each ``record``'s rank as ``place``, for groups small enough to sort in a single task.

    Null records do not increment the rank. The output stays partitioned by ``keys``, so
    :func:`collect_pages` needs no further shuffle.
    """
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order_by, "record")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rank = F.greatest(F.count("record").over(running_window), F.lit(1))
    return records.select(
        *keys, "record", rank.alias("place"), F.lit(1).alias("copies")
    )


def rank_records(
    records: DataFrame, keys: Sequence[str], bucket: Column, order_by: Column
) -> DataFrame:
    """Return each distinct ``record`` per group with its first rank (``place``) and occurrence count (``copies``).

    Records are ordered by ``bucket`` and then ``order_by``. Each task sorts a bucket rather than a whole group,
    so ``bucket`` must split even the largest group into ranges of bounded size. Duplicates are aggregated
    before sorting, so they cannot inflate a bucket.
    """
    bucketed = records.withColumns(
        {"_band": bucket, "_order": order_by, "_digest": F.xxhash64("record")}
    )
    record_counts = bucketed.groupBy(*keys, "_band", "_order", "_digest").agg(
        F.any_value("record").alias("record"), F.count("*").alias("copies")
    )
    bucket_sizes = bucketed.groupBy(*keys, "_band").agg(F.count("*").alias("copies"))
    offsets = bucket_sizes.select(
        *keys, "_band", _count_preceding_records(keys, "_band").alias("_offset")
    )
    rank = (
        F.col("_offset")
        + _count_preceding_records([*keys, "_band"], "_order", "record")
        + 1
    )
    return record_counts.join(offsets, [*keys, "_band"]).select(
        *keys, "record", rank.alias("place"), "copies"
    )


def collect_pages(ranked: DataFrame, keys: Sequence[str], page_size: int) -> DataFrame:
    """Aggregate ranked records into one row per group and ``page``, with an ordered ``records`` array.

    Each duplicate occupies its own position, so duplicates of one record may span several pages.
    """
    first = F.col("place")
    last = F.col("place") + F.col("copies") - 1
    page = F.col("page").cast("long")
    copies_on_page = F.least(last, page * page_size) - F.greatest(
        first - 1, (page - 1) * page_size
    )
    entries = F.sort_array(
        F.collect_list(
            F.struct("place", "record", copies_on_page.cast("int").alias("copies"))
        )
    )
    records = F.flatten(
        F.transform(
            entries, lambda entry: F.array_repeat(entry["record"], entry["copies"])
        )
    )
    return (
        ranked.withColumn(
            "page",
            F.explode(
                F.sequence(page_number(first, page_size), page_number(last, page_size))
            ),
        )
        .groupBy(*keys, "page")
        .agg(records.alias("records"))
    )


def _count_preceding_records(keys: Sequence[str], *order_by: str) -> Column:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("copies").over(running_window) - F.col("copies")
