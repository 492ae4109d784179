"""Scan pruning with pushdown predicates whose size is bounded regardless of the number of lookup keys."""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 32


def hash_bucket(key: str) -> Column:
    """Return the hash bucket of a key column."""
    return F.pmod(F.hash(key), F.lit(BUCKETS))


class KeyRanges(NamedTuple):
    """The hash ``buckets`` of a set of lookup keys, and a filter ``condition`` that all of them satisfy."""

    buckets: list[int]
    condition: Column


def key_ranges(lookup: DataFrame, keys: Sequence[str]) -> KeyRanges:
    """Compute min/max ranges of the keys in ``lookup`` for Parquet row group skipping.

    Ranges are computed per hash bucket of the first key. They are exact for a few keys and become
    less selective with more, so a join is still needed to select the matching rows.
    """
    range_cols = [
        name
        for name, dtype in lookup.select(*keys).dtypes
        if dtype in ("string", "date", "bigint")
    ]
    stat_exprs = (
        F.struct(F.min(name), F.max(name), F.bool_or(F.isnull(name))).alias(name)
        for name in range_cols
    )
    bucket_stats = (
        lookup.groupBy(hash_bucket(keys[0])).agg(F.count("*"), *stat_exprs).collect()
    )
    conditions = (
        _in_any_range(name, [row[name] for row in bucket_stats]) for name in range_cols
    )
    return KeyRanges(
        [row[0] for row in bucket_stats],
        reduce(operator.and_, conditions, F.lit(bool(bucket_stats))),
    )


def _in_any_range(col_name: str, ranges: Sequence[tuple]) -> Column:
    """Build a predicate matching any of the ``(min, max, has_null)`` ranges, merging those that overlap."""
    merged: list[list] = []
    for lower, upper, _ in sorted(
        key_range for key_range in ranges if key_range[0] is not None
    ):
        if merged and lower <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], upper)
        else:
            merged.append([lower, upper])
    null_condition = (
        F.isnull(col_name) if any(has_null for *_, has_null in ranges) else F.lit(False)
    )
    return reduce(
        operator.or_,
        (F.col(col_name).between(*bounds) for bounds in merged),
        null_condition,
    )
