"""Commit history aggregated by organisation, repository, language and hour."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgelens.functions.people import is_bot
from forgelens.functions.times import utc_day, utc_hour, utc_midnight
from forgelens.operators.joins import join_as_of
from forgelens.operators.ranking import first_per_key
from forgelens.plans.activity.timeseries import daily_commits
from forgelens.plans.history.commits import commit_and_author_counts, read_history
from forgelens.plans.layers.gold import UNKNOWN_LANGUAGE, activity_month
from forgelens.schemas import REPO_KEYS, SNAPSHOT_KEYS
from forgelens.sources.tables import read_repos

# Rollup level names, indexed by the number of grouping keys rolled up.
_LEVELS = ["month", "repo", "org", "all"]


def activity_rollup(history: DataFrame) -> DataFrame:
    """Count commits and distinct authors by repository and month, with subtotals at each rollup ``level``."""
    keys = [*REPO_KEYS, "activity_month"]
    level = F.lit(_LEVELS)[F.bit_count(F.grouping_id())].alias("level")
    totals = (
        history.select("*", activity_month())
        .rollup(keys)
        .agg(level, *commit_and_author_counts())
    )
    return totals.select(
        "level", *keys, "commit_count", "author_count", "unattributed_count"
    )


def language_trends(history: DataFrame, raw_repos: DataFrame) -> DataFrame:
    """Compute monthly commit count, repository count and commit share per language, across all organisations.

    Each commit is attributed to its repository's language as of the commit date. Commits that predate
    the repository's first snapshot use the language in that snapshot.
    """
    repos = raw_repos.withColumnRenamed("name", "repo_name")
    languages = first_per_key(
        repos, ["repo_name", *SNAPSHOT_KEYS], [F.desc("id"), "list_position"]
    )
    daily_counts = join_as_of(
        daily_commits(history, *REPO_KEYS),
        languages.select(*REPO_KEYS, "extract_date", "language"),
        REPO_KEYS,
        at="activity_date",
        since="extract_date",
        backdate_first=True,
    )
    month = utc_midnight(F.trunc("activity_date", "month")).alias("activity_month")
    return (
        daily_counts.groupBy(
            month, F.coalesce("language", F.lit(UNKNOWN_LANGUAGE)).alias("language")
        )
        .agg(
            F.sum("commit_count").alias("commit_count"),
            F.count_distinct(*REPO_KEYS).alias("repository_count"),
        )
        .withColumn("commit_share", _share_within("activity_month"))
    )


def commit_punch_card(history: DataFrame) -> DataFrame:
    """Count timestamped commits by organisation, bot flag, UTC weekday (Monday = 1) and UTC hour."""
    grouped = history.dropna(subset=["commit_timestamp"]).groupBy(
        "org",
        is_bot(F.col("author_login")).eqNullSafe(True).alias("is_bot"),
        (F.weekday(utc_day("commit_timestamp")) + 1).alias("weekday"),
        utc_hour("commit_timestamp").alias("hour_of_day"),
    )
    return grouped.agg(F.count("*").alias("commit_count")).withColumn(
        "commit_share", _share_within("org", "is_bot")
    )


def query_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report commit and author counts per repository and month, per repository, per organisation and overall."""
    return activity_rollup(read_history(spark, data_dir))


def query_language_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each language's monthly share of all commits."""
    return language_trends(read_history(spark, data_dir), read_repos(spark, data_dir))


def query_commit_punch_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each organisation's commits by weekday and hour, separately for humans and bots."""
    return commit_punch_card(read_history(spark, data_dir))


def _share_within(*keys: str) -> Column:
    return F.col("commit_count") / F.sum("commit_count").over(Window.partitionBy(*keys))
