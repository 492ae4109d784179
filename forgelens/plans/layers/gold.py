"""Gold layer: nine per-snapshot reports built from Silver tables.

A snapshot already covers a trailing window of commits, so no report filters by date. Commits with a
null timestamp are still counted and are grouped under a null week or month.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgelens.functions.times import utc_month, utc_week
from forgelens.operators.ranking import number_rows
from forgelens.plans.layers.silver import (
    select_distinct_commits,
    dedup_contributors,
    query_silver_repositories,
)
from forgelens.schemas import SNAPSHOT_KEYS, SNAPSHOT_REPO_KEYS
from forgelens.sources.tables import read_commits, read_contributors

SNAPSHOT_AUTHOR_KEYS = [*SNAPSHOT_REPO_KEYS, "author_login"]
UNKNOWN_LANGUAGE = "Unknown"

_TIMELINE_COLUMNS = [
    *SNAPSHOT_AUTHOR_KEYS,
    "activity_week",
    "weekly_commit_count",
    "first_active_week",
]


def repo_activity(commits: DataFrame) -> DataFrame:
    """Count commits per repository, including repositories that were not selected."""
    return _count_by_group(commits, "commit_count_30d", *SNAPSHOT_REPO_KEYS)


def weekly_trends(commits: DataFrame) -> DataFrame:
    """Count commits per repository and week (starting Monday). Weeks without commits are omitted."""
    return _count_by_group(
        commits, "commit_count", *SNAPSHOT_REPO_KEYS, activity_week()
    )


def monthly_trends(commits: DataFrame) -> DataFrame:
    """Count commits per repository and calendar month. Months without commits are omitted."""
    return _count_by_group(
        commits, "commit_count", *SNAPSHOT_REPO_KEYS, activity_month()
    )


def language_distribution(repositories: DataFrame) -> DataFrame:
    """Count repositories per language. Nulls are labelled after aggregation, so they keep a separate row."""
    counts = _count_by_group(
        repositories, "repository_count", *SNAPSHOT_KEYS, "language"
    )
    return counts.withColumn(
        "language", F.coalesce("language", F.lit(UNKNOWN_LANGUAGE))
    )


def contributor_counts(contributors: DataFrame) -> DataFrame:
    """Count contributors per repository, including anonymous contributors."""
    renamed = contributors.withColumnRenamed("snapshot_date", "extract_date")
    return _count_by_group(renamed, "contributor_count_snapshot", *SNAPSHOT_REPO_KEYS)


def popularity_vs_activity(repositories: DataFrame, activity: DataFrame) -> DataFrame:
    """Join stars and forks with :func:`repo_activity`. A count of 0 may also mean that commits were not fetched."""
    return repositories.join(activity, SNAPSHOT_REPO_KEYS, "left").select(
        *SNAPSHOT_KEYS,
        "repo_id",
        "repo_name",
        "stargazers_count",
        "forks_count",
        F.coalesce("commit_count_30d", F.lit(0)).alias("commit_count_30d"),
    )


def filter_attributed_commits(commits: DataFrame) -> DataFrame:
    """Keep commits that are linked to an account. Author reports count only these commits."""
    return commits.dropna(subset=["author_login"])


def count_author_weekly_commits(commits: DataFrame) -> DataFrame:
    """Count commits per repository, author and week."""
    return _count_by_group(
        filter_attributed_commits(commits),
        "weekly_commit_count",
        *SNAPSHOT_AUTHOR_KEYS,
        activity_week(),
    )


def count_author_total_commits(commits: DataFrame) -> DataFrame:
    """Count commits per repository and author."""
    return _count_by_group(
        filter_attributed_commits(commits), "total_commits", *SNAPSHOT_AUTHOR_KEYS
    )


def label_first_weeks(
    author_weeks: DataFrame, author_keys: Sequence[str] = SNAPSHOT_AUTHOR_KEYS
) -> DataFrame:
    """Add each author's ``first_active_week`` and a status of new for that week and returning otherwise."""
    first_week = F.min("activity_week").over(Window.partitionBy(*author_keys))
    return author_weeks.select("*", first_week.alias("first_active_week")).select(
        "*", _contributor_status()
    )


def contributor_timeline(commits: DataFrame) -> DataFrame:
    """Return weekly activity per repository and author. New means first seen in this snapshot, not first ever."""
    return label_first_weeks(count_author_weekly_commits(commits))


def rank_authors(authors: DataFrame) -> DataFrame:
    """Add each author's rank by ``total_commits`` (ties broken by login) and share of the repository total."""
    ranked = number_rows(
        authors,
        SNAPSHOT_REPO_KEYS,
        [F.desc("total_commits"), "author_login"],
        "contributor_rank",
        totals={"repo_commit_total": "total_commits"},
    )
    return ranked.withColumns(
        {
            "contributor_rank": F.col("contributor_rank").cast("int"),
            "contribution_share": F.try_divide("total_commits", "repo_commit_total"),
        }
    )


def contributor_concentration(commits: DataFrame) -> DataFrame:
    """Compute each author's rank in a repository and share of its attributed commits."""
    return rank_authors(count_author_total_commits(commits))


def contributor_behavior(commits: DataFrame) -> DataFrame:
    """Return the contributor timeline with the author's rank and share on every weekly row.

    Each author's weekly counts are collected into a small array before ranking, so the commits are
    aggregated once and the timeline and concentration reports need no join.
    """
    authors = (
        count_author_weekly_commits(commits)
        .groupBy(SNAPSHOT_AUTHOR_KEYS)
        .agg(
            F.sum("weekly_commit_count").alias("total_commits"),
            F.min("activity_week").alias("first_active_week"),
            F.collect_list(F.struct("activity_week", "weekly_commit_count")).alias(
                "weeks"
            ),
        )
    )
    author_weeks = rank_authors(authors).select("*", F.inline("weeks"))
    ranking_columns = [
        "contributor_rank",
        "total_commits",
        "repo_commit_total",
        "contribution_share",
    ]
    return author_weeks.select(
        *_TIMELINE_COLUMNS, _contributor_status(), *ranking_columns
    )


def split_behavior(behavior: DataFrame) -> dict[str, DataFrame]:
    """Derive the timeline and concentration reports from the output of :func:`contributor_behavior`."""
    first_week_rows = behavior.filter(
        F.col("activity_week").eqNullSafe(F.col("first_active_week"))
    )
    ranking_columns = [
        "total_commits",
        "contributor_rank",
        "repo_commit_total",
        "contribution_share",
    ]
    return {
        "contributor_timeline": behavior.select(
            *_TIMELINE_COLUMNS, "contributor_status"
        ),
        "contributor_concentration": first_week_rows.select(
            *SNAPSHOT_AUTHOR_KEYS, *ranking_columns
        ),
    }


def get_report_builders(
    repositories: DataFrame, commits: DataFrame, contributors: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    """Return report builders by name. Timeline and concentration are derived from ``contributor_behavior``."""
    return {
        "repo_activity": lambda: repo_activity(commits),
        "weekly_trends": lambda: weekly_trends(commits),
        "monthly_trends": lambda: monthly_trends(commits),
        "language_distribution": lambda: language_distribution(repositories),
        "contributor_counts": lambda: contributor_counts(contributors),
        "popularity_vs_activity": lambda: popularity_vs_activity(
            repositories, repo_activity(commits)
        ),
        "contributor_behavior": lambda: contributor_behavior(commits),
    }


def activity_week() -> Column:
    """Return the commit's UTC week, aliased as ``activity_week``."""
    return utc_week("commit_timestamp").alias("activity_week")


def activity_month() -> Column:
    """Return the commit's UTC month, aliased as ``activity_month``."""
    return utc_month("commit_timestamp").alias("activity_month")


def query_repo_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commits per repository in each snapshot."""
    return repo_activity(_read_distinct_commits(spark, data_dir))


def query_weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commits per repository and week in each snapshot."""
    return weekly_trends(_read_distinct_commits(spark, data_dir, "commit_timestamp"))


def query_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commits per repository and month in each snapshot."""
    return monthly_trends(_read_distinct_commits(spark, data_dir, "commit_timestamp"))


def query_language_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count selected repositories per language in each snapshot."""
    return language_distribution(query_silver_repositories(spark, data_dir))


def query_contributor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contributors per repository in each snapshot."""
    return contributor_counts(dedup_contributors(read_contributors(spark, data_dir)))


def query_popularity_vs_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return star, fork and commit counts for every selected repository."""
    repositories = query_silver_repositories(spark, data_dir)
    return popularity_vs_activity(repositories, query_repo_activity(spark, data_dir))


def query_contributor_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's weekly commit counts per repository, labelled new or returning."""
    return contributor_timeline(
        _read_distinct_commits(spark, data_dir, "author_login", "commit_timestamp")
    )


def query_contributor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's rank and commit share per repository."""
    return contributor_concentration(
        _read_distinct_commits(spark, data_dir, "author_login")
    )


def query_contributor_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's weekly commit counts and status, with their rank and share in the repository."""
    return contributor_behavior(
        _read_distinct_commits(spark, data_dir, "author_login", "commit_timestamp")
    )


def _read_distinct_commits(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return select_distinct_commits(read_commits(spark, data_dir), *columns)


def _count_by_group(
    df: DataFrame, output_column: str, *group_keys: Column | str
) -> DataFrame:
    return df.groupBy(*group_keys).count().withColumnRenamed("count", output_column)


def _contributor_status() -> Column:
    is_first_week = F.col("first_active_week") == F.col("activity_week")
    return (
        F.when(is_first_week, "new").otherwise("returning").alias("contributor_status")
    )
