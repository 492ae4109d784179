"""Snapshot ordering. Organisations are extracted on different days, so each has its own snapshot dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelens.defaults import WINDOW_DAYS
from forgelens.operators.joins import join_skewed
from forgelens.schemas import SNAPSHOT_KEYS
from forgelens.sources.scratch import materialize


def build_snapshot_sequence(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct extract dates per key, each with its ``previous_date`` and ``next_date``."""
    date_window = Window.partitionBy(*keys).orderBy("extract_date")
    adjacent_dates = {
        "previous_date": F.lag("extract_date").over(date_window),
        "next_date": F.lead("extract_date").over(date_window),
    }
    return records.select(*keys, "extract_date").distinct().withColumns(adjacent_dates)


def get_org_date_ranges(raw_commits: DataFrame) -> DataFrame:
    """Return the date range each organisation's snapshots cover, ``first_day`` to ``last_day`` inclusive."""
    return raw_commits.groupBy("org").agg(
        F.date_sub(F.min("extract_date"), WINDOW_DAYS).alias("first_day"),
        F.max("extract_date").alias("last_day"),
    )


def split_off_last_day(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into an initial load (all earlier extract dates) and a daily increment (the latest date)."""
    is_last_day = F.col("extract_date") == F.lit(
        records.agg(F.max("extract_date")).first()[0]
    )
    return records.filter(~is_last_day), records.filter(is_last_day)


def split_off_latest_snapshot(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into earlier snapshots and each organisation's latest snapshot."""
    latest = materialize(
        records.groupBy("org").agg(F.max("extract_date").alias("extract_date")),
        "latest",
    )
    return join_skewed(records, latest, SNAPSHOT_KEYS, "left_anti"), join_skewed(
        records, latest, SNAPSHOT_KEYS, "left_semi"
    )
