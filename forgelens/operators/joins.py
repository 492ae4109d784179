"""Joins that tolerate heavily skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_skewed(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a null-safe join on ``keys`` that lets adaptive query execution (AQE) split hot keys in ``facts``.

    Spark broadcasts ``lookup`` if it is small enough, and otherwise splits skewed partitions of
    ``facts``. It skips the split if either side is already partitioned by the join keys, as it is
    after an aggregation, or if a downstream step reuses the join's partitioning. Joining on a
    temporary struct of the keys avoids both cases.
    """
    join_key = F.struct(*keys).alias("_join_key")
    value_cols = [col_name for col_name in lookup.columns if col_name not in keys]
    return (
        facts.select("*", join_key)
        .join(lookup.select(join_key, *value_cols), "_join_key", how)
        .drop("_join_key")
    )


def join_as_of(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    at: str,
    since: str,
    backdate_first: bool = False,
) -> DataFrame:
    """Left-join each fact to the version of its key that was in effect on the fact's date.

    ``at`` is the date column of ``facts``. ``since`` is the effective date column of ``versions``, which must have
    at most one row per key and date. With ``backdate_first``, a key's first version also covers all earlier dates.
    """
    window = Window.partitionBy(*keys).orderBy(since)
    valid_from = (
        F.when(F.row_number().over(window) > 1, F.col(since))
        if backdate_first
        else F.col(since)
    )
    validity_cols = {
        "_from": valid_from,
        "_until": F.lead(since).over(window),
        "_version_key": F.struct(*keys),
    }
    periods = versions.withColumns(validity_cols).drop(*keys, since)
    join_condition = (
        (F.struct(*keys) == F.col("_version_key"))
        & (F.isnull("_from") | (F.col("_from") <= F.col(at)))
        & (F.isnull("_until") | (F.col(at) < F.col("_until")))
    )
    return facts.join(periods, join_condition, "left").drop(
        "_from", "_until", "_version_key"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
