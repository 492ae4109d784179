"""Top-N previews of each report for display on a results page."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.defaults import PREVIEW_LINES
from forgelens.operators.joins import union_by_name
from forgelens.operators.ranking import top_per_group
from forgelens.plans.layers import gold, silver
from forgelens.schemas import SNAPSHOT_KEYS

# Reports sorted by a metric in descending order, mapped to their (label, metric) columns.
RANKED_REPORTS = {
    "repo_activity": ("repo_name", "commit_count_30d"),
    "language_distribution": ("language", "repository_count"),
    "contributor_counts": ("repo_name", "contributor_count_snapshot"),
    "popularity_vs_activity": ("repo_name", "stargazers_count"),
}

# Reports sorted in ascending order, mapped to their sort columns.
TIMELINE_REPORTS = {
    "weekly_trends": ("repo_name", "activity_week"),
    "monthly_trends": ("repo_name", "activity_month"),
    "contributor_behavior": ("repo_name", "activity_week", "contributor_rank"),
}


def report_sort_order(report_name: str) -> list[Column]:
    """Return the sort expressions used to display the given report."""
    if report_name in TIMELINE_REPORTS:
        return [F.asc(column) for column in TIMELINE_REPORTS[report_name]]
    label_col, metric_col = RANKED_REPORTS[report_name]
    return [F.desc_nulls_last(metric_col), F.asc(label_col)]


def build_preview(
    report_name: str, report: DataFrame, lines: int = PREVIEW_LINES
) -> DataFrame:
    """Return the report's first ``lines`` rows per snapshot, with the row number in ``line``."""
    return top_per_group(
        report, SNAPSHOT_KEYS, report_sort_order(report_name), lines, "line"
    )


def repository_preview(
    repositories: DataFrame, lines: int = PREVIEW_LINES
) -> DataFrame:
    """Return the name, language, stars and forks of each snapshot's most recently pushed repositories."""
    preview_cols = ["repo_name", "language", "stargazers_count", "forks_count"]
    return silver.select_top_by_push(repositories, lines).select(
        *SNAPSHOT_KEYS, F.col("activity_rank").alias("line"), *preview_cols
    )


def build_ranked_previews(
    reports: Mapping[str, DataFrame], lines: int = PREVIEW_LINES
) -> DataFrame:
    """Combine the previews of all ranked reports into one table with ``label`` and ``amount`` columns."""
    combined = union_by_name(
        reports[name].select(
            *SNAPSHOT_KEYS,
            F.lit(name).alias("report"),
            F.col(label_col).alias("label"),
            F.col(metric_col).alias("amount")
        )
        for name, (label_col, metric_col) in RANKED_REPORTS.items()
    )
    top_rows = top_per_group(
        combined,
        [*SNAPSHOT_KEYS, "report"],
        [F.desc_nulls_last("amount"), "label"],
        lines,
        "line",
    )
    return top_rows.select(*SNAPSHOT_KEYS, "report", "line", "label", "amount")


def query_report_previews(
    spark: SparkSession, data_dir: str, lines: int = PREVIEW_LINES
) -> DataFrame:
    """Return the top rows of the four ranked reports for each snapshot."""
    reports = {
        "repo_activity": gold.query_repo_activity(spark, data_dir),
        "language_distribution": gold.query_language_distribution(spark, data_dir),
        "contributor_counts": gold.query_contributor_counts(spark, data_dir),
        "popularity_vs_activity": gold.query_popularity_vs_activity(spark, data_dir),
    }
    return build_ranked_previews(reports, lines)


def query_report_preview(
    spark: SparkSession, data_dir: str, lines: int = PREVIEW_LINES
) -> DataFrame:
    """Return the most recently pushed repositories, shown at the top of each snapshot's results page."""
    return repository_preview(silver.query_silver_repositories(spark, data_dir), lines)


def query_weekly_trends_preview(
    spark: SparkSession, data_dir: str, lines: int = PREVIEW_LINES
) -> DataFrame:
    """The first lines of every snapshot's weekly trends, by repository and week."""
    return build_preview(
        "weekly_trends", gold.query_weekly_trends(spark, data_dir), lines
    )


def query_contributor_behavior_preview(
    spark: SparkSession, data_dir: str, lines: int = PREVIEW_LINES
) -> DataFrame:
    """Return the first rows of each snapshot's contributor behaviour, ordered by repository, week and rank."""
    return build_preview(
        "contributor_behavior", gold.query_contributor_behavior(spark, data_dir), lines
    )
