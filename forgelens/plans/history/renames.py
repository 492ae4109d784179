"""Track repositories and accounts across renames, which name-based reports would double-count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.operators.joins import join_as_of, join_skewed
from forgelens.plans.layers.silver import select_distinct_commits
from forgelens.schemas import REPO_KEYS, SNAPSHOT_KEYS, SNAPSHOT_REPO_KEYS
from forgelens.sources.scratch import materialize
from forgelens.sources.tables import read_commits, read_contributors, read_repos


def activity_across_renames(raw_commits: DataFrame, raw_repos: DataFrame) -> DataFrame:
    """Count distinct commits per repository id, across all names they were fetched under.

    Each name resolves case-insensitively to the repository that last had it as of the snapshot date.
    Unresolved names are grouped into one row per organisation with a null id.
    """
    repo_ids_by_name = raw_repos.groupBy(
        *SNAPSHOT_KEYS, F.lower("name").alias("folded_name")
    ).agg(F.max("id").alias("repo_id"))
    fetched_names = (
        raw_commits.select(SNAPSHOT_REPO_KEYS)
        .distinct()
        .withColumn("folded_name", F.lower("repo_name"))
    )
    resolved = join_as_of(
        fetched_names,
        repo_ids_by_name,
        ["org", "folded_name"],
        at="extract_date",
        since="extract_date",
    )
    resolved = materialize(resolved.drop("folded_name"), "names")

    latest_name_sort_key = F.struct(-F.unix_date("extract_date"), "repo_name")
    names = resolved.groupBy("org", "repo_id").agg(
        F.min_by("repo_name", latest_name_sort_key).alias("latest_name"),
        F.count_distinct("repo_name").alias("name_count"),
    )
    commits_by_repo = join_skewed(
        select_distinct_commits(raw_commits), resolved, SNAPSHOT_REPO_KEYS
    ).groupBy("org", "repo_id")
    return join_skewed(
        names,
        commits_by_repo.agg(F.count_distinct("sha").alias("commit_count")),
        ["org", "repo_id"],
    )


def account_renames(raw_contributors: DataFrame) -> DataFrame:
    """Return every login of each renamed account, with its first and last seen dates and the ``current_login``."""
    logins = (
        raw_contributors.dropna(subset=["id", "login"])
        .groupBy(F.col("id").alias("contributor_id"), "login")
        .agg(
            F.min("extract_date").alias("first_seen"),
            F.max("extract_date").alias("last_seen"),
            F.count_distinct(*REPO_KEYS).alias("repo_count"),
        )
    )
    latest_login_sort_key = F.struct(
        -F.unix_date("last_seen"), -F.unix_date("first_seen"), "login"
    )
    accounts = logins.groupBy("contributor_id").agg(
        F.min_by("login", latest_login_sort_key).alias("current_login"),
        F.count("*").alias("login_count"),
    )
    return join_skewed(
        logins,
        accounts.filter("login_count > 1").drop("login_count"),
        ["contributor_id"],
    )


def query_activity_across_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commits per repository id over all snapshots, so that a renamed repository keeps one history."""
    return activity_across_renames(
        read_commits(spark, data_dir), read_repos(spark, data_dir)
    )


def query_account_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the previous logins of renamed accounts to their current logins."""
    return account_renames(read_contributors(spark, data_dir))
