"""Commit history as time series per repository.

Commits are pre-aggregated by day before any window function is applied, so window size is bounded
by the date range rather than by commit volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgelens.defaults import WINDOW_DAYS
from forgelens.functions.times import week_start_date, utc_day, utc_midnight
from forgelens.operators.joins import join_skewed
from forgelens.plans.history.commits import commit_history, read_history
from forgelens.plans.history.snapshots import get_org_date_ranges
from forgelens.schemas import REPO_KEYS
from forgelens.sources.tables import read_commits


def daily_commits(history: DataFrame, *keys: str) -> DataFrame:
    """Return the ``commit_count`` per key and UTC ``activity_date``, excluding commits without a timestamp."""
    grouped = history.groupBy(*keys, utc_day("commit_timestamp").alias("activity_date"))
    return grouped.agg(F.count("*").alias("commit_count")).dropna(
        subset=["activity_date"]
    )


def filter_to_covered_days(
    daily_counts: DataFrame, date_ranges: DataFrame
) -> DataFrame:
    """Keep the days covered by their organisation's snapshots. Data for other days may be incomplete or invalid."""
    return join_skewed(daily_counts, date_ranges, ["org"]).filter(
        "activity_date BETWEEN first_day AND last_day"
    )


def weekly_momentum(raw_commits: DataFrame, moving_avg_weeks: int = 4) -> DataFrame:
    """Compute weekly commits per repository, with week-over-week change, moving average and running total.

    Inactive weeks within the organisation's date range are zero-filled.
    """
    date_ranges = get_org_date_ranges(raw_commits)
    week_starts = F.sequence(
        F.unix_date(week_start_date("first_day")), F.unix_date("last_day"), F.lit(7)
    )
    week_spine = join_skewed(
        raw_commits.select(REPO_KEYS).distinct(), date_ranges, ["org"]
    ).select(
        *REPO_KEYS,
        F.explode(week_starts).alias("monday"),
        F.lit(0).alias("commit_count"),
    )
    active_days = filter_to_covered_days(
        daily_commits(commit_history(raw_commits), *REPO_KEYS), date_ranges
    ).select(
        *REPO_KEYS,
        F.unix_date(week_start_date("activity_date")).alias("monday"),
        "commit_count",
    )
    weekly = (
        week_spine.unionByName(active_days)
        .groupBy(*REPO_KEYS, "monday")
        .agg(F.sum("commit_count").alias("commit_count"))
    )
    window = Window.partitionBy(REPO_KEYS).orderBy("monday")
    return weekly.select(
        *REPO_KEYS,
        utc_midnight(F.date_from_unix_date("monday")).alias("activity_week"),
        "commit_count",
        (F.col("commit_count") - F.lag("commit_count").over(window)).alias(
            "weekly_change"
        ),
        F.avg("commit_count")
        .over(window.rowsBetween(1 - moving_avg_weeks, 0))
        .alias("moving_average"),
        F.sum("commit_count").over(window).alias("running_total"),
    )


def rolling_activity(history: DataFrame) -> DataFrame:
    """Compute commit and exact distinct author counts over the 30 days ending on each active day.

    Both are cumulative sums of deltas, so no author sets are held in memory. A day's commits are added
    on that day and subtracted 30 days later. Each author is subtracted after 30 days or on their next
    active day, whichever comes first, to avoid double counting.
    """
    day = F.col("activity_date")
    commits = F.col("commit_count")
    authors = F.isnotnull("author_login").cast("long")
    expiry_date = F.date_add(day, WINDOW_DAYS)
    deltas = F.array(
        _delta_struct(day, new_commits=commits, commits=commits, authors=authors),
        _delta_struct(expiry_date, commits=-commits),
        _delta_struct(F.least(expiry_date, "next_active_day"), authors=-authors),
    )
    running_window = Window.partitionBy(REPO_KEYS).orderBy(day)
    return (
        daily_commits(history, *REPO_KEYS, "author_login")
        .withColumn(
            "next_active_day",
            F.lead(day).over(
                Window.partitionBy("author_login", *REPO_KEYS).orderBy(day)
            ),
        )
        .select(*REPO_KEYS, F.inline(deltas))
        .groupBy(*REPO_KEYS, day)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("commit_count", "commits", "authors")
            )
        )
        .withColumn("commit_count_30d", F.sum("commits").over(running_window))
        .withColumn("author_count_30d", F.sum("authors").over(running_window))
        .filter(commits > 0)
        .drop("commits", "authors")
    )


def activity_spikes(
    raw_commits: DataFrame,
    baseline_days: int = 28,
    spike_factor: int = 5,
    min_commits: int = 5,
) -> DataFrame:
    """Find days with at least ``min_commits`` commits and at least ``spike_factor`` times the baseline.

    The baseline is the mean over the preceding ``baseline_days``. Inactive days count as 0, so the whole
    baseline window must lie within the organisation's date range.
    """
    epoch_day = F.unix_date("activity_date")
    baseline_window = (
        Window.partitionBy(REPO_KEYS)
        .orderBy(epoch_day)
        .rangeBetween(-baseline_days, -1)
    )
    commits = F.col("commit_count")
    baseline_commits = F.col("earlier_commits")
    return (
        filter_to_covered_days(
            daily_commits(commit_history(raw_commits), *REPO_KEYS),
            get_org_date_ranges(raw_commits),
        )
        .withColumn(
            "earlier_commits",
            F.coalesce(F.sum(commits).over(baseline_window), F.lit(0)),
        )
        .filter(F.datediff("activity_date", "first_day") >= baseline_days)
        .filter(
            (commits >= min_commits)
            & (commits * baseline_days >= baseline_commits * spike_factor)
        )
        .select(
            *REPO_KEYS,
            "activity_date",
            commits,
            (baseline_commits / baseline_days).alias("baseline"),
        )
    )


def query_weekly_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each repository's zero-filled weekly commit counts and trend metrics."""
    return weekly_momentum(read_commits(spark, data_dir))


def query_rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each repository's exact trailing 30-day commit and author counts for every active day."""
    return rolling_activity(read_history(spark, data_dir))


def query_activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days on which a repository's commit count spiked above its baseline."""
    return activity_spikes(read_commits(spark, data_dir))


def _delta_struct(
    day: Column,
    new_commits: Column | int = 0,
    commits: Column | int = 0,
    authors: Column | int = 0,
) -> Column:
    deltas = {"commit_count": new_commits, "commits": commits, "authors": authors}
    return F.struct(
        day.alias("activity_date"),
        *(F.lit(delta).cast("long").alias(name) for name, delta in deltas.items()),
    )
