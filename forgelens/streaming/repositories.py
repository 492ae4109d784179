"""Streaming jobs that track the latest state of each repository and enrich commits with repository attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forgelens.defaults import REPO_LIMIT
from forgelens.operators.joins import join_skewed
from forgelens.plans.layers.silver import (
    REPO_FLAG_COLUMNS,
    is_known_active,
    project_repositories,
    recency_sort_key,
    select_top_by_push,
)
from forgelens.schemas import SNAPSHOT_REPO_KEYS
from forgelens.sources.scratch import scratch_path
from forgelens.sources.stored_table import StoredTable
from forgelens.sources.tables import stream_table
from forgelens.streaming.runner import await_all, start_update_stream

_OUTPUT_COLUMNS = ["repo_name", "stargazers_count", "pushed_at", "extract_date"]
_SNAPSHOT_COMMIT_KEYS = [*SNAPSHOT_REPO_KEYS, "sha"]


def state_table(spark: SparkSession, warehouse: str) -> StoredTable:
    """Return the table of latest repository states. Inactive and low-ranked ones are kept, as they may requalify."""
    schema = (
        "org string, repo_id bigint, repo_name string, stargazers_count bigint, pushed_at timestamp, "
        "extract_date date, archived boolean, disabled boolean"
    )
    return StoredTable(
        spark, f"{warehouse}/live_repositories", ["org", "repo_id"], schema
    )


def start_repository_states(
    raw_repos: DataFrame, warehouse: str, interval: str | None = None
) -> StreamingQuery:
    """Start the query that maintains :func:`state_table`. Late-arriving records never overwrite newer ones."""
    table = state_table(raw_repos.sparkSession, warehouse)
    latest_state = F.max_by(
        F.struct(*_OUTPUT_COLUMNS, *REPO_FLAG_COLUMNS), recency_sort_key()
    ).alias("state")
    states = (
        project_repositories(raw_repos)
        .groupBy("repo_id", "org")
        .agg(latest_state)
        .select(*table.keys, "state.*")
    )
    return start_update_stream(
        states, table.replace_once, warehouse, "repository_states", interval
    )


def select_active_repositories(states: DataFrame, limit: int = REPO_LIMIT) -> DataFrame:
    """Return each organisation's most recently pushed active repositories, based on their latest states."""
    ranked = select_top_by_push(states.filter(is_known_active()), limit, within=["org"])
    return ranked.select("org", "repo_id", "activity_rank", *_OUTPUT_COLUMNS)


def enriched_table(spark: SparkSession, warehouse: str) -> StoredTable:
    """Return the table of each snapshot's commits with their repository id and language, where known."""
    schema = "org string, extract_date date, repo_name string, sha string, repo_id bigint, language string"
    return StoredTable(
        spark,
        f"{warehouse}/live_enriched_commits",
        _SNAPSHOT_COMMIT_KEYS,
        schema,
        bucketed=True,
    )


def start_commit_enrichment(
    raw_commits: DataFrame,
    raw_repos: DataFrame,
    warehouse: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the query that maintains :func:`enriched_table`. Commits and repositories may arrive in any order.

    A stream-stream outer join requires a watermark and never updates an emitted row. Instead, both streams
    are unioned into one aggregation, in which repository rows have a null sha. Commits are written
    immediately, and rewritten whenever a higher-priority record for their repository arrives.
    """
    spark = raw_commits.sparkSession
    enriched = enriched_table(spark, warehouse)
    schema = "org string, extract_date date, repo_name string, repo_id bigint, language string"
    repo_table = StoredTable(
        spark,
        f"{warehouse}/live_name_owners",
        SNAPSHOT_REPO_KEYS,
        schema,
        bucketed=True,
    )

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        repo_updates = batch_df.filter(F.isnull("sha")).select(
            *SNAPSHOT_REPO_KEYS, "owner.*"
        )
        repo_table.replace_once(repo_updates, batch_id)
        stale_commits = enriched.lookup(repo_updates, on=SNAPSHOT_REPO_KEYS)
        commits = (
            batch_df.filter(F.isnotnull("sha"))
            .select(_SNAPSHOT_COMMIT_KEYS)
            .union(stale_commits.select(_SNAPSHOT_COMMIT_KEYS))
            .distinct()
        )
        enriched.replace_once(
            join_skewed(
                commits, repo_table.lookup(batch_df), SNAPSHOT_REPO_KEYS, "left"
            ),
            batch_id,
        )

    repo_struct = F.struct(
        "repo_id", F.bitwise_not("list_position").alias("earliness"), "language"
    ).alias("owner")
    candidate_repos = (
        project_repositories(raw_repos)
        .filter(is_known_active())
        .select(*SNAPSHOT_REPO_KEYS, repo_struct)
    )
    commits_and_repos = raw_commits.select(_SNAPSHOT_COMMIT_KEYS).unionByName(
        candidate_repos, allowMissingColumns=True
    )
    changes = commits_and_repos.groupBy("sha", *SNAPSHOT_REPO_KEYS).agg(
        F.max("owner").alias("owner")
    )
    return start_update_stream(
        changes, enrich_batch, warehouse, "commit_enrichment", interval
    )


def query_stream_active_repositories(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Process all available repository records and return each organisation's top 200 active repositories."""
    warehouse = warehouse or scratch_path(spark, "warehouse")
    await_all(
        start_repository_states(stream_table(spark, data_dir, "raw_repos"), warehouse)
    )
    return select_active_repositories(state_table(spark, warehouse).read())


def query_stream_commit_enrichment(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Process all available records from both streams and return commits with their repository id and language."""
    warehouse = warehouse or scratch_path(spark, "warehouse")
    streams = (
        stream_table(spark, data_dir, name) for name in ("raw_commits", "raw_repos")
    )
    await_all(start_commit_enrichment(*streams, warehouse))
    return enriched_table(spark, warehouse).read()
