"""Silver layer: cleaned repositories, commits and contributors.

Snapshots are cleaned independently, but a single query plan handles any number of them. The inputs are raw
records from the input tables or from Bronze.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.defaults import REPO_LIMIT
from forgelens.functions.people import contributor_key
from forgelens.functions.times import parse_instant
from forgelens.operators.joins import join_skewed
from forgelens.operators.ranking import first_per_key, top_per_group
from forgelens.schemas import SNAPSHOT_KEYS, SNAPSHOT_REPO_KEYS
from forgelens.sources.tables import read_commits, read_contributors, read_repos

REPO_COUNT_COLUMNS = ["stargazers_count", "forks_count", "open_issues_count"]
REPO_FLAG_COLUMNS = ["archived", "disabled"]

# sha comes first because Spark sorts on a prefix of the first key, and a sha prefix resolves almost every comparison.
SNAPSHOT_COMMIT_KEYS = ["sha", *SNAPSHOT_REPO_KEYS]


def project_repositories(raw_repos: DataFrame) -> DataFrame:
    """Project repository records to their Silver column names and parse timestamps."""
    return raw_repos.withColumnsRenamed({"id": "repo_id", "name": "repo_name"}).select(
        *SNAPSHOT_KEYS,
        "repo_id",
        "repo_name",
        "full_name",
        "language",
        *REPO_COUNT_COLUMNS,
        *REPO_FLAG_COLUMNS,
        *(
            parse_instant(F.col(column)).alias(column)
            for column in ("created_at", "updated_at", "pushed_at")
        ),
        "list_position",
    )


def get_latest_versions(
    repos: DataFrame, within: Sequence[str] = SNAPSHOT_KEYS
) -> DataFrame:
    """Deduplicate by ``repo_id`` and ``within``, preferring the latest snapshot, latest push, then lowest list position."""
    recency_order = [
        F.desc("extract_date"),
        F.desc_nulls_last("pushed_at"),
        "list_position",
    ]
    return first_per_key(repos, ["repo_id", *within], recency_order)


def recency_sort_key() -> Column:
    """Return the ordering of :func:`get_latest_versions` as a struct for ``max_by``, where a window is unsuitable."""
    return F.struct(
        "extract_date", "pushed_at", F.bitwise_not("list_position").alias("earliness")
    )


def is_known_active() -> Column:
    """Check that ``archived`` and ``disabled`` are both false. Unlike extraction, analysis excludes null flags."""
    return F.col("archived").eqNullSafe(False) & F.col("disabled").eqNullSafe(False)


def select_top_by_push(
    repos: DataFrame, limit: int = REPO_LIMIT, within: Sequence[str] = SNAPSHOT_KEYS
) -> DataFrame:
    """Return the most recently pushed repositories with their ``activity_rank``, breaking ties by name and id."""
    sort_order = [
        F.desc_nulls_last("pushed_at"),
        F.asc_nulls_last("repo_name"),
        F.asc_nulls_last("repo_id"),
    ]
    return top_per_group(repos, within, sort_order, limit, "activity_rank")


def rank_repositories(raw_repos: DataFrame, limit: int = REPO_LIMIT) -> DataFrame:
    """Rank each snapshot's active repositories by latest push and keep the top ``limit``.

    Deduplication runs before the active filter so that a stale record cannot reintroduce a
    recently archived repository.
    """
    return select_top_by_push(
        get_latest_versions(project_repositories(raw_repos)).filter(is_known_active()),
        limit,
    )


def clean_repositories(raw_repos: DataFrame, limit: int = REPO_LIMIT) -> DataFrame:
    """Build the Silver repository table, with one row per snapshot and selected repository."""
    return rank_repositories(raw_repos, limit).drop(
        "activity_rank", "list_position", *REPO_FLAG_COLUMNS
    )


def flatten_commits(raw_commits: DataFrame, *extra_cols: Column) -> DataFrame:
    """Flatten commit records. Login and id come from the hosting service; name and email are set by the author."""
    account = F.col("author")
    git_author = F.col("commit.author")
    return raw_commits.select(
        *SNAPSHOT_REPO_KEYS,
        "sha",
        *(account[field].alias(f"author_{field}") for field in ("login", "id")),
        *(
            git_author[field].alias(f"commit_author_{field}")
            for field in ("name", "email")
        ),
        parse_instant(git_author["date"]).alias("commit_timestamp"),
        "commit.message",
        *extra_cols,
    )


def dedup_commits(commits: DataFrame) -> DataFrame:
    """Deduplicate by snapshot, repository and sha. If duplicates differ, keep the lowest-sorting row for determinism."""
    tiebreakers = [
        F.asc_nulls_last(name)
        for name in commits.columns
        if name not in SNAPSHOT_COMMIT_KEYS
    ]
    return first_per_key(commits, SNAPSHOT_COMMIT_KEYS, tiebreakers or ["sha"])


def select_distinct_commits(raw_commits: DataFrame, *columns: str) -> DataFrame:
    """Return distinct Silver commits with only the key and ``columns``. Assumes duplicates are identical.

    Reports built on this read and shuffle only the columns they need, and avoid a sort.
    """
    return (
        flatten_commits(raw_commits)
        .select(*SNAPSHOT_REPO_KEYS, "sha", *columns)
        .distinct()
    )


def attach_repo_id(facts: DataFrame, repositories: DataFrame) -> DataFrame:
    """Look up ``repo_id`` by snapshot and name, or null if unmatched. If repositories share a name, use the highest id."""
    repo_ids = repositories.groupBy(SNAPSHOT_REPO_KEYS).agg(
        F.max("repo_id").alias("repo_id")
    )
    return join_skewed(facts, repo_ids, SNAPSHOT_REPO_KEYS, "left")


def clean_commits(raw_commits: DataFrame, repositories: DataFrame) -> DataFrame:
    """Build the Silver commit table. Commits of unselected repositories are kept with a null ``repo_id``."""
    return attach_repo_id(dedup_commits(flatten_commits(raw_commits)), repositories)


def project_contributors(raw_contributors: DataFrame) -> DataFrame:
    """Project contributor records to their Silver column names. Here, anonymous means a null login."""
    login = F.col("login")
    return raw_contributors.select(
        *SNAPSHOT_REPO_KEYS,
        *(
            F.col(field).alias(f"contributor_{field}")
            for field in ("login", "id", "name")
        ),
        "contributions",
        "type",
        login.isNull().alias("is_anonymous"),
        contributor_key(login, F.col("name"), F.col("contributions")).alias(
            "contributor_key"
        ),
        "list_position",
    )


def dedup_contributors(raw_contributors: DataFrame) -> DataFrame:
    """Keep each contributor's first record per snapshot and repository. Duplicates are dropped, not summed."""
    dedup_keys = ["contributor_key", "is_anonymous", *SNAPSHOT_REPO_KEYS]
    deduplicated = first_per_key(
        project_contributors(raw_contributors), dedup_keys, ["list_position"]
    )
    return deduplicated.drop("contributor_key", "list_position")


def clean_contributors(
    raw_contributors: DataFrame, repositories: DataFrame
) -> DataFrame:
    """Build the Silver contributor table, with one row per contributor, repository and ``snapshot_date``."""
    contributors = attach_repo_id(dedup_contributors(raw_contributors), repositories)
    return contributors.withColumnRenamed("extract_date", "snapshot_date")


def query_silver_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each snapshot's 200 most recently pushed active repositories."""
    return clean_repositories(read_repos(spark, data_dir))


def query_silver_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's flattened, deduplicated commits with parsed timestamps and repository ids."""
    return clean_commits(
        read_commits(spark, data_dir), query_silver_repositories(spark, data_dir)
    )


def query_silver_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's contributors, deduplicated per repository, with ``is_anonymous`` and ``repo_id``."""
    return clean_contributors(
        read_contributors(spark, data_dir), query_silver_repositories(spark, data_dir)
    )
