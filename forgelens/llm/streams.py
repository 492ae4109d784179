"""Compute row offsets in a deterministic random order within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelens.session import get_parallelism

_RANGES_PER_TASK = 4


def with_stream_offset(
    df: DataFrame,
    group_col: str,
    id_cols: Sequence[str],
    size: Column,
    output_col: str,
    seed: int = 0,
) -> DataFrame:
    """Add ``output_col``: the total ``size`` of all preceding rows with the same ``group_col``.

    Rows are ordered by a hash of ``id_cols``, and the leading bits of that hash split each group into evenly sized
    ranges. Each task computes a running sum within a range, and a window over just the range totals gives each range's
    starting offset. The result does not depend on the number of ranges. ``group_col`` must not contain nulls.
    """
    range_bits = (_RANGES_PER_TASK * get_parallelism(df.sparkSession)).bit_length()
    row_hash = F.xxhash64(F.lit(seed), *id_cols)
    hashed = df.withColumns(
        {
            "_lot": row_hash,
            "_stretch": F.shiftright(row_hash, 64 - range_bits),
            "_size": size,
        }
    )

    def sum_preceding_sizes(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("_size").over(window) - F.col("_size")

    range_totals = hashed.groupBy(group_col, "_stretch").agg(
        F.sum("_size").alias("_size")
    )
    range_offsets = range_totals.select(
        group_col,
        "_stretch",
        sum_preceding_sizes([group_col], ["_stretch"]).alias("_start"),
    )
    offset = F.col("_start") + sum_preceding_sizes(
        [group_col, "_stretch"], ["_lot", *id_cols]
    )
    return hashed.join(range_offsets, [group_col, "_stretch"]).select(
        *df.columns, offset.alias(output_col)
    )
