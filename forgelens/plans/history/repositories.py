"""Repository tables maintained across snapshots: latest state and version history (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgelens.operators.joins import join_skewed
from forgelens.plans.history.snapshots import split_off_last_day
from forgelens.plans.layers.silver import (
    REPO_COUNT_COLUMNS,
    REPO_FLAG_COLUMNS,
    get_latest_versions,
    project_repositories,
    recency_sort_key,
)
from forgelens.schemas import SNAPSHOT_KEYS
from forgelens.sources.scratch import scratch_path
from forgelens.sources.stored_table import StoredTable
from forgelens.sources.tables import read_repos

_REPO_ID_KEYS = ["org", "repo_id"]
_STATE_COLUMNS = [
    "repo_name",
    "language",
    *REPO_COUNT_COLUMNS,
    *REPO_FLAG_COLUMNS,
    "pushed_at",
    "list_position",
]
_VERSIONED_COLUMNS = ["repo_name", "language", *REPO_FLAG_COLUMNS]
_VERSIONED_SCHEMA = (
    "repo_name string, language string, archived boolean, disabled boolean"
)


def merge_repositories(raw_repos: DataFrame, warehouse: str) -> DataFrame:
    """Upsert snapshots into the table of each repository's latest known state and return the full table.

    A snapshot also implies which repositories were removed, so its whole organisation is merged. Removed
    repositories are kept with ``still_listed`` set to false. Snapshots may be replayed or arrive out of order.
    """
    schema = (
        "org string, repo_id bigint, repo_name string, language string, stargazers_count bigint, "
        "forks_count bigint, open_issues_count bigint, archived boolean, disabled boolean, pushed_at timestamp, "
        "first_seen date, last_seen date, still_listed boolean, list_position bigint"
    )
    table = StoredTable(
        raw_repos.sparkSession, f"{warehouse}/known_repositories", ["org"], schema
    )
    incoming = project_repositories(raw_repos).withColumn(
        "first_seen", F.col("extract_date")
    )
    existing = table.lookup(incoming)
    observations = existing.withColumnRenamed("last_seen", "extract_date").unionByName(
        incoming, allowMissingColumns=True
    )
    merged = observations.groupBy("repo_id", "org").agg(
        F.max_by(F.struct(_STATE_COLUMNS), recency_sort_key()).alias("state"),
        F.min("first_seen").alias("first_seen"),
        F.max("extract_date").alias("last_seen"),
    )
    latest_snapshot_dates = observations.groupBy("org").agg(
        F.max("extract_date").alias("last_list")
    )
    still_listed = (F.col("last_seen") == F.col("last_list")).alias("still_listed")
    table.replace(
        join_skewed(merged, latest_snapshot_dates, ["org"]).select(
            "*", "state.*", still_listed
        )
    )
    return table.read().drop("list_position")


def build_repo_versions(observations: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from one row per repository and date, tracking name, language and flag changes."""
    repo_window = Window.partitionBy(_REPO_ID_KEYS).orderBy("extract_date")
    state = F.struct(_VERSIONED_COLUMNS)
    changes = observations.withColumn(
        "is_change", ~state.eqNullSafe(F.lag(state).over(repo_window))
    ).filter("is_change")
    return changes.select(
        *_REPO_ID_KEYS,
        F.row_number().over(repo_window).alias("version"),
        *_VERSIONED_COLUMNS,
        F.col("extract_date").alias("valid_from"),
        F.lead("extract_date").over(repo_window).alias("valid_to"),
    )


def update_versions(raw_repos: DataFrame, warehouse: str) -> DataFrame:
    """Merge snapshots into the version table, closing and opening versions as needed, and return the full table.

    Per-snapshot rows are also stored, because a late-arriving snapshot can split a past version.
    Versions are rebuilt only for organisations in the incoming snapshots.
    """
    spark = raw_repos.sparkSession
    observations_table = StoredTable(
        spark,
        f"{warehouse}/repository_sightings",
        SNAPSHOT_KEYS,
        f"org string, extract_date date, repo_id bigint, {_VERSIONED_SCHEMA}",
    )
    versions_table = StoredTable(
        spark,
        f"{warehouse}/repository_versions",
        ["org"],
        f"org string, repo_id bigint, version int, {_VERSIONED_SCHEMA}, valid_from date, valid_to date",
    )
    stored = observations_table.replace(
        get_latest_versions(project_repositories(raw_repos))
    )
    versions_table.replace(
        build_repo_versions(observations_table.lookup(stored, on=["org"]))
    )
    return versions_table.read()


def query_merge_repositories(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build each repository's latest state from the earlier snapshots, then upsert the last day's."""
    warehouse = warehouse or scratch_path(spark, "warehouse")
    earlier, latest = split_off_last_day(read_repos(spark, data_dir))
    merge_repositories(earlier, warehouse)
    return merge_repositories(latest, warehouse)


def query_repository_versions(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return each repository's name, language and flag history with validity date ranges."""
    warehouse = warehouse or scratch_path(spark, "warehouse")
    earlier, latest = split_off_last_day(read_repos(spark, data_dir))
    update_versions(earlier, warehouse)
    return update_versions(latest, warehouse)
