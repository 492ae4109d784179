"""Detect changes in repository selection, stars and contributors between consecutive snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgelens.defaults import REPO_LIMIT
from forgelens.operators.joins import join_skewed
from forgelens.operators.ranking import number_rows
from forgelens.plans.history.snapshots import build_snapshot_sequence
from forgelens.plans.layers.silver import (
    is_known_active,
    get_latest_versions,
    project_repositories,
    select_top_by_push,
)
from forgelens.schemas import REPO_KEYS, SNAPSHOT_KEYS, SNAPSHOT_REPO_KEYS
from forgelens.sources.tables import read_contributors, read_repos

_CHANGE_SOURCE_COLUMNS = {
    "star_change": "stargazers_count",
    "fork_change": "forks_count",
    "issue_change": "open_issues_count",
}


def selection_changes(raw_repos: DataFrame, limit: int = REPO_LIMIT) -> DataFrame:
    """Return the repositories that entered, stayed in or left each snapshot's selection, and why they left."""
    latest_repos = get_latest_versions(project_repositories(raw_repos))
    selected = select_top_by_push(latest_repos.filter(is_known_active()), limit)
    snapshot_diff = _compare_with_previous_snapshot(
        selected, raw_repos, ["org"], "repo_id", "activity_rank"
    )
    repo_statuses = latest_repos.select(
        *SNAPSHOT_KEYS, "repo_id", is_known_active().alias("is_active")
    )
    change_type = (
        F.when(F.col("is_present") & F.col("was_present"), "stayed")
        .when(F.col("is_present"), "entered")
        .when(F.isnull("is_active"), "removed")
        .when(F.col("is_active"), "outranked")
        .otherwise("inactive")
    )
    return snapshot_diff.join(
        repo_statuses, [*SNAPSHOT_KEYS, "repo_id"], "left"
    ).select(
        *SNAPSHOT_KEYS,
        "repo_id",
        "previous_date",
        F.col("previous_value").alias("previous_rank"),
        "activity_rank",
        change_type.alias("movement"),
    )


def star_growth(raw_repos: DataFrame) -> DataFrame:
    """Compute each repository's star, fork and issue deltas since it last appeared, ranked by stars gained per day."""
    repo_window = Window.partitionBy("repo_id", "org").orderBy("extract_date")
    changes = get_latest_versions(project_repositories(raw_repos)).select(
        *SNAPSHOT_KEYS,
        "repo_id",
        "repo_name",
        F.lag("extract_date").over(repo_window).alias("previous_date"),
        *(
            (F.col(count_col) - F.lag(count_col).over(repo_window)).alias(change_col)
            for change_col, count_col in _CHANGE_SOURCE_COLUMNS.items()
        ),
    )
    growth = changes.dropna(subset=["previous_date"]).withColumn(
        "stars_per_day",
        F.col("star_change") / F.datediff("extract_date", "previous_date"),
    )
    ranked = number_rows(
        growth,
        SNAPSHOT_KEYS,
        [F.desc_nulls_last("stars_per_day"), "repo_id"],
        "trending_rank",
    )
    return ranked.withColumn("trending_rank", F.col("trending_rank").cast("int"))


def contribution_changes(raw_contributors: DataFrame) -> DataFrame:
    """Return contributors who joined or left a repository, or whose count changed. Accounts are matched by id."""
    accounts = (
        raw_contributors.dropna(subset=["id"])
        .groupBy(*SNAPSHOT_REPO_KEYS, F.col("id").alias("contributor_id"))
        .agg(F.min_by("contributions", "list_position").alias("contributions"))
    )
    change_type = (
        F.when(~F.col("was_present"), "joined")
        .when(~F.col("is_present"), "left")
        .when(~F.col("contributions").eqNullSafe(F.col("previous_value")), "changed")
    )
    snapshot_diff = _compare_with_previous_snapshot(
        accounts, raw_contributors, REPO_KEYS, "contributor_id", "contributions"
    )
    return snapshot_diff.filter(change_type.isNotNull()).select(
        *SNAPSHOT_REPO_KEYS,
        "contributor_id",
        "previous_date",
        change_type.alias("change"),
        F.col("previous_value").alias("previous_contributions"),
        "contributions",
    )


def query_selection_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes to each organisation's top 200 repositories between consecutive snapshots."""
    return selection_changes(read_repos(spark, data_dir))


def query_star_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank trending repositories by star growth between snapshots."""
    return star_growth(read_repos(spark, data_dir))


def query_contribution_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the all-time contributor lists into a change feed."""
    return contribution_changes(read_contributors(spark, data_dir))


def _compare_with_previous_snapshot(
    entries: DataFrame,
    records: DataFrame,
    group_keys: Sequence[str],
    id_col: str,
    value_col: str,
) -> DataFrame:
    """Compare each group's entries with its previous snapshot, taking the snapshot dates from ``records``.

    Return one row per ``id_col`` in either snapshot, with ``is_present``, ``was_present``, ``value_col`` and ``previous_value``.
    Each entry is exploded into its previous and next snapshot comparisons to avoid a self-join.
    """
    as_newer = F.struct("extract_date", "previous_date", F.lit(True).alias("is_newer"))
    as_older = F.struct(
        F.col("next_date").alias("extract_date"),
        F.col("extract_date").alias("previous_date"),
        F.lit(False).alias("is_newer"),
    )
    is_newer = F.col("is_newer")
    return (
        join_skewed(
            entries,
            build_snapshot_sequence(records, group_keys),
            [*group_keys, "extract_date"],
        )
        .select(*group_keys, id_col, value_col, F.inline(F.array(as_newer, as_older)))
        .dropna(subset=["extract_date", "previous_date"])
        .groupBy(*group_keys, "extract_date", "previous_date", id_col)
        .agg(
            F.bool_or(is_newer).alias("is_present"),
            F.bool_or(~is_newer).alias("was_present"),
            F.max(F.when(~is_newer, F.col(value_col))).alias("previous_value"),
            F.max(F.when(is_newer, F.col(value_col))).alias(value_col),
        )
    )
