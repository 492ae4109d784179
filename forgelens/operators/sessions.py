"""Sessionization of events by key, based on inactivity gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelens.operators.joins import join_skewed


def with_session_start(
    events: DataFrame, keys: Sequence[str], timestamp_col: str, max_gap_seconds: int
) -> DataFrame:
    """Add each event's ``session_start``. A gap of exactly ``max_gap_seconds`` continues the session.

    Events are grouped into time buckets of ``max_gap_seconds``. Events in one bucket always share a session,
    so only the buckets are sorted, and their number is bounded by the time range rather than the event count.
    """
    max_gap_micros = max_gap_seconds * 1_000_000
    bucketed = events.withColumn(
        "_slot", F.floor(F.unix_seconds(timestamp_col) / max_gap_seconds)
    )
    window = Window.partitionBy(*keys).orderBy("_slot")
    gap_micros = F.unix_micros("_first") - F.lag(F.unix_micros("_last")).over(window)
    session_starts = (
        bucketed.groupBy(*keys, "_slot")
        .agg(F.min(timestamp_col).alias("_first"), F.max(timestamp_col).alias("_last"))
        .withColumn(
            "_opening",
            F.when(gap_micros <= max_gap_micros, None).otherwise(F.col("_first")),
        )
        .select(*keys, "_slot", F.max("_opening").over(window).alias("session_start"))
    )
    return join_skewed(bucketed, session_starts, [*keys, "_slot"]).drop("_slot")
