"""Consistency checks within and across the repository, commit and contributor sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.defaults import REPO_LIMIT
from forgelens.functions.people import has_anonymous_type
from forgelens.operators.joins import union_by_name
from forgelens.plans.layers import gold, silver
from forgelens.schemas import SNAPSHOT_REPO_KEYS
from forgelens.sources.tables import read_commits, read_contributors, read_repos


def anonymous_contributors(raw_contributors: DataFrame) -> DataFrame:
    """Compare each repository's anonymous contributor counts by type before cleaning and by missing login after."""
    anonymous_by_type = has_anonymous_type(F.col("type"))
    anonymous_by_login = F.col("is_anonymous")
    contributors = (
        silver.project_contributors(raw_contributors)
        .groupBy(*SNAPSHOT_REPO_KEYS, "contributor_key", "is_anonymous")
        .agg(
            F.count("*").alias("raw_records"),
            F.count_if(anonymous_by_type).alias("raw_anonymous"),
            F.count_if(anonymous_by_type != anonymous_by_login).alias(
                "mismatched_records"
            ),
        )
    )
    return contributors.groupBy(SNAPSHOT_REPO_KEYS).agg(
        *(
            F.sum(name).alias(name)
            for name in ("raw_records", "raw_anonymous", "mismatched_records")
        ),
        F.count("*").alias("clean_contributors"),
        F.count_if(anonymous_by_login).alias("clean_anonymous"),
        (F.count_if(anonymous_by_login) / F.count("*")).alias("anonymous_share"),
    )


def orphan_repositories(
    raw_repos: DataFrame,
    raw_commits: DataFrame,
    raw_contributors: DataFrame,
    limit: int = REPO_LIMIT,
) -> DataFrame:
    """Find repository names that have commits or contributors but match no selected repository, with the reason."""
    listed_repos = silver.project_repositories(raw_repos)
    active_repos = silver.get_latest_versions(listed_repos).filter(
        silver.is_known_active()
    )
    sources = {
        "listed": listed_repos,
        "active": active_repos,
        "selected": silver.select_top_by_push(active_repos, limit),
        "commit_count": silver.select_distinct_commits(raw_commits),
        "contributor_records": raw_contributors,
    }
    source_counts = (
        union_by_name(
            df.select(*SNAPSHOT_REPO_KEYS, F.lit(True).alias(source))
            for source, df in sources.items()
        )
        .groupBy(SNAPSHOT_REPO_KEYS)
        .agg(*(F.count(source).alias(source) for source in sources))
    )
    reason = (
        F.when(F.col("listed") == 0, "unlisted")
        .when(F.col("active") > 0, "over_limit")
        .otherwise("inactive")
    )
    orphans = source_counts.filter(
        "selected = 0 AND commit_count + contributor_records > 0"
    )
    return orphans.select(
        *SNAPSHOT_REPO_KEYS,
        reason.alias("reason"),
        "commit_count",
        "contributor_records",
    )


def reconcile_contributors(
    raw_contributors: DataFrame, commits: DataFrame
) -> DataFrame:
    """Compare each login's all-time contributions to a repository with its recent commits and assign a ``status``."""
    listed_counts = (
        raw_contributors.dropna(subset=["login"])
        .groupBy(*SNAPSHOT_REPO_KEYS, "login")
        .agg(
            F.min_by("contributions", "list_position").alias("contributions"),
            F.lit(True).alias("is_listed"),
        )
    )
    recent_counts = gold.count_author_total_commits(commits).withColumnsRenamed(
        {"author_login": "login", "total_commits": "recent_commits"}
    )
    status = (
        F.when(F.isnull("is_listed"), "unlisted")
        .when(F.col("recent_commits") == 0, "dormant")
        .when(F.col("contributions") < F.col("recent_commits"), "undercounted")
        .otherwise("active")
    )
    logins = listed_counts.join(
        recent_counts, [*SNAPSHOT_REPO_KEYS, "login"], "full"
    ).fillna({"recent_commits": 0})
    return logins.withColumn("status", status).drop("is_listed")


def query_anonymous_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the type-based and login-based definitions of anonymous for each repository."""
    return anonymous_contributors(read_contributors(spark, data_dir))


def query_orphan_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repositories whose commits or contributors are assigned no repository ID, with the reason."""
    return orphan_repositories(
        read_repos(spark, data_dir),
        read_commits(spark, data_dir),
        read_contributors(spark, data_dir),
    )


def query_reconcile_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each repository's contributors as active, dormant, undercounted or unlisted."""
    commits = silver.select_distinct_commits(
        read_commits(spark, data_dir), "author_login"
    )
    return reconcile_contributors(read_contributors(spark, data_dir), commits)
