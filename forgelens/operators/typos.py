"""Fuzzy matching of spellings that differ by one typo, without an all-pairs comparison."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.functions.names import (
    name_similarity,
    near_spellings,
    near_thirds,
    thirds,
)
from forgelens.operators.joins import join_skewed


def typo_pairs(
    queries: DataFrame,
    vocabulary: DataFrame,
    scope_keys: Sequence[str],
    min_similarity: float,
) -> DataFrame:
    """Match each ``spelling`` in ``queries`` to every ``correction`` in ``vocabulary`` with the same ``scope_keys``.

    Two different spellings match if they are equal after deleting at most one character from each, and
    their similarity is at least ``min_similarity``.

    Matching explodes each spelling into a row per character, so both inputs are deduplicated first and the
    vocabulary is prefiltered to spellings with one of their thirds in a query. The prefilter drops no matches.
    """

    def explode_keys(
        spellings: DataFrame, hash_fn: Callable[[Column], Column]
    ) -> DataFrame:
        exploded = spellings.withColumn("key", F.explode(hash_fn(F.col("spelling"))))
        return exploded.withColumn("key", F.xxhash64(*scope_keys, "key"))

    queries, vocabulary = (
        df.select(*scope_keys, "spelling").distinct() for df in (queries, vocabulary)
    )
    query_keys = explode_keys(queries, near_thirds).select("key").distinct()
    candidates = (
        join_skewed(explode_keys(vocabulary, thirds), query_keys, ["key"], "left_semi")
        .drop("key")
        .distinct()
    )
    corrections = explode_keys(candidates, near_spellings).select(
        "key", F.col("spelling").alias("correction")
    )
    spelling = F.col("spelling")
    correction = F.col("correction")
    return (
        join_skewed(explode_keys(queries, near_spellings), corrections, ["key"])
        .filter(
            (spelling != correction)
            & (name_similarity(spelling, correction) >= min_similarity)
        )
        .drop("key")
        .distinct()
    )
