"""Streaming deduplication that tolerates heavily skewed keys."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_rows(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per key across all micro-batches. ``keys`` defaults to all columns.

    On a stream, ``dropDuplicates`` shuffles every row, sending all duplicates of a hot key to one
    task. To limit that skew, each Arrow batch is first deduplicated on the map side.
    """
    key_columns = list(keys or df.columns)

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_columns)).append_column(
                "_row", pa.array(np.arange(batch.num_rows))
            )
            first_indices = indexed_keys.group_by(
                key_columns, use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(key_columns)
