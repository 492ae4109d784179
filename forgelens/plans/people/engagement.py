"""Contributor engagement metrics: weekly flow, cohort retention and activity streaks.

All three start from one row per author and active week, so the number of weeks bounds every window partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgelens.functions.people import is_person
from forgelens.functions.times import week_start_date, utc_midnight
from forgelens.plans.activity.timeseries import daily_commits, filter_to_covered_days
from forgelens.plans.history.commits import commit_history
from forgelens.plans.history.snapshots import get_org_date_ranges
from forgelens.schemas import REPO_KEYS
from forgelens.sources.tables import read_commits

_REPO_AUTHOR_KEYS = ["author_login", *REPO_KEYS]
_ORG_AUTHOR_KEYS = ["org", "author_login"]
_DAYS_PER_WEEK = 7


def compute_contributor_flow(raw_commits: DataFrame) -> DataFrame:
    """Count new, retained and resumed accounts per repository and week, plus those lapsed since the previous week."""
    author_window = Window.partitionBy(_REPO_AUTHOR_KEYS).orderBy("monday")
    active_weeks = _get_active_weeks(
        raw_commits, _REPO_AUTHOR_KEYS, F.isnotnull("author_login")
    ).withColumns(
        {
            "previous": F.lag("monday").over(author_window),
            "next": F.lead("monday").over(author_window),
        }
    )
    next_week = F.date_add("monday", _DAYS_PER_WEEK)
    active_status = (
        F.when(F.isnull("previous"), "new")
        .when(F.datediff("monday", "previous") == _DAYS_PER_WEEK, "retained")
        .otherwise("resumed")
    )
    lapsed_status = F.when(
        ~F.col("next").eqNullSafe(next_week) & (next_week <= F.col("last_day")),
        "lapsed",
    )
    transitions = F.stack(
        F.lit(2), "monday", active_status, next_week, lapsed_status
    ).alias("monday", "move")
    status = F.col("move")
    return (
        active_weeks.select(*REPO_KEYS, transitions)
        .filter(status.isNotNull())
        .groupBy(*REPO_KEYS, utc_midnight("monday").alias("activity_week"))
        .agg(
            F.count_if(status != "lapsed").alias("active_count"),
            *(
                F.count_if(status == kind).alias(f"{kind}_count")
                for kind in ("new", "retained", "resumed", "lapsed")
            ),
        )
    )


def cohort_retention(raw_commits: DataFrame) -> DataFrame:
    """Compute weekly retention for author cohorts, grouped by the week of their first commit to an organisation."""
    cohort_window = Window.partitionBy("org", "cohort_week").orderBy("weeks_since")
    return (
        _get_active_weeks(
            raw_commits, _ORG_AUTHOR_KEYS, is_person(F.col("author_login"))
        )
        .withColumn(
            "first_monday", F.min("monday").over(Window.partitionBy(_ORG_AUTHOR_KEYS))
        )
        .groupBy(
            "org",
            utc_midnight("first_monday").alias("cohort_week"),
            (F.datediff("monday", "first_monday") / _DAYS_PER_WEEK)
            .cast("int")
            .alias("weeks_since"),
        )
        .agg(F.count("*").alias("active_authors"))
        .withColumn("cohort_size", F.first("active_authors").over(cohort_window))
        .withColumn("retention", F.col("active_authors") / F.col("cohort_size"))
        .select(
            "org",
            "cohort_week",
            "weeks_since",
            "cohort_size",
            "active_authors",
            "retention",
        )
    )


def compute_author_streaks(raw_commits: DataFrame) -> DataFrame:
    """Compute active weeks, longest weekly streak and days since the last commit per organisation and author."""
    # Gaps and islands: the week and its row number advance together within a streak, so their difference identifies it.
    week_index = F.row_number().over(
        Window.partitionBy(_ORG_AUTHOR_KEYS).orderBy("monday")
    )
    streaks = (
        _get_active_weeks(
            raw_commits, _ORG_AUTHOR_KEYS, is_person(F.col("author_login"))
        )
        .withColumn("run", F.date_sub("monday", week_index * _DAYS_PER_WEEK))
        .groupBy(*_ORG_AUTHOR_KEYS, "run")
        .agg(
            F.count("*").alias("weeks"),
            F.min("monday").alias("start"),
            F.min(F.datediff("last_day", "last_active_day")).alias("idle_days"),
        )
    )
    return streaks.groupBy(_ORG_AUTHOR_KEYS).agg(
        F.sum("weeks").alias("active_weeks"),
        F.max("weeks").alias("longest_streak"),
        utc_midnight(F.min_by("start", F.struct(-F.col("weeks"), "start"))).alias(
            "streak_start"
        ),
        F.min("idle_days").alias("idle_days"),
    )


def query_contributor_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's weekly counts of new, retained, resumed and lapsed authors."""
    return compute_contributor_flow(read_commits(spark, data_dir))


def query_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention of each organisation's weekly cohorts of new authors."""
    return cohort_retention(read_commits(spark, data_dir))


def query_author_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's longest streak and current idle days, to identify regular contributors who churned."""
    return compute_author_streaks(read_commits(spark, data_dir))


def _get_active_weeks(
    raw_commits: DataFrame, author_keys: Sequence[str], condition: Column
) -> DataFrame:
    """Return one row per author and week (``monday``) with a commit matching ``condition`` in the covered date range."""
    daily_counts = daily_commits(
        commit_history(raw_commits).filter(condition), *author_keys
    )
    return (
        filter_to_covered_days(daily_counts, get_org_date_ranges(raw_commits))
        .groupBy(
            *author_keys, week_start_date("activity_date").alias("monday"), "last_day"
        )
        .agg(F.max("activity_date").alias("last_active_day"))
    )
