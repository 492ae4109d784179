"""Standalone queries for each pipeline step, for debugging where a row was changed or dropped."""

from pyspark.sql import DataFrame, SparkSession

from forgelens.operators.joins import union_by_name
from forgelens.plans.layers import bronze, checks, gold, silver
from forgelens.schemas import (
    COMMITS,
    CONTRIBUTORS,
    REPOS,
    SNAPSHOT_KEYS,
    SNAPSHOT_REPO_KEYS,
    SOURCES,
)
from forgelens.sources.raw_zone import read_table_files
from forgelens.sources.tables import (
    read_commits,
    read_contributors,
    read_records,
    read_repos,
)


def query_scan_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw zone repository records using the input table schema, without persisting them."""
    return _scan(spark, data_dir, REPOS)


def query_scan_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw zone commit records using the nested input table schema, without persisting them."""
    return _scan(spark, data_dir, COMMITS)


def query_scan_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw zone contributor records using the input table schema, without persisting them."""
    return _scan(spark, data_dir, CONTRIBUTORS)


def query_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source file, snapshot, repository and list position of every raw zone record."""
    records = union_by_name(_scan(spark, data_dir, source) for source in SOURCES)
    return records.select("source_file", *SNAPSHOT_REPO_KEYS, "list_position")


def query_project_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all repository records with renamed columns and parsed timestamps."""
    return silver.project_repositories(read_repos(spark, data_dir))


def query_latest_repo_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per snapshot and repository, including inactive repositories."""
    return silver.get_latest_versions(query_project_repositories(spark, data_dir))


def query_filter_active_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repositories whose latest record has both ``archived`` and ``disabled`` explicitly false."""
    return query_latest_repo_version(spark, data_dir).filter(silver.is_known_active())


def query_top_repos_by_push(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranking by latest push that is used to select repositories."""
    ranked = silver.select_top_by_push(query_filter_active_strict(spark, data_dir))
    return ranked.select(
        *SNAPSHOT_KEYS, "activity_rank", "repo_id", "repo_name", "pushed_at"
    )


def query_flatten_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flattened commit records, including duplicates."""
    return silver.flatten_commits(read_commits(spark, data_dir))


def query_dedup_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flattened, deduplicated commits before the repository id lookup."""
    return silver.dedup_commits(query_flatten_commits(spark, data_dir))


def query_commits_with_repo_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repository id of each commit record, or null if unmatched."""
    records = read_commits(spark, data_dir).select(*SNAPSHOT_REPO_KEYS, "sha")
    return silver.attach_repo_id(
        records, silver.query_silver_repositories(spark, data_dir)
    )


def query_project_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all contributor records with renamed columns, flagging those with a null login."""
    return silver.project_contributors(read_contributors(spark, data_dir)).drop(
        "contributor_key"
    )


def query_contributor_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's deduplication key, showing which records are treated as the same contributor."""
    records = silver.project_contributors(read_contributors(spark, data_dir))
    return records.select(*SNAPSHOT_REPO_KEYS, "list_position", "contributor_key")


def query_dedup_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated contributors before the repository id lookup."""
    return silver.dedup_contributors(read_contributors(spark, data_dir))


def query_contributors_with_repo_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repository id of each contributor record, or null if unmatched."""
    records = read_contributors(spark, data_dir).select(
        *SNAPSHOT_REPO_KEYS, "list_position"
    )
    return silver.attach_repo_id(
        records, silver.query_silver_repositories(spark, data_dir)
    )


def query_attributed_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned commits used as input to the author reports."""
    commits = silver.select_distinct_commits(
        read_commits(spark, data_dir), "author_login", "commit_timestamp"
    )
    return gold.filter_attributed_commits(commits)


def query_author_weekly_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly commit counts per author used for the contributor timeline."""
    return gold.count_author_weekly_commits(query_attributed_commits(spark, data_dir))


def query_author_total_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total commit counts used to compute author ranks and contribution shares."""
    return gold.count_author_total_commits(
        silver.select_distinct_commits(read_commits(spark, data_dir), "author_login")
    )


def query_contributor_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each repository's authors by commit count."""
    return gold.query_contributor_concentration(spark, data_dir).drop(
        "repo_commit_total", "contribution_share"
    )


def query_check_duplicate_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate commits per snapshot, before and after deduplication."""
    records = read_commits(spark, data_dir).select(silver.SNAPSHOT_COMMIT_KEYS)
    raw_counts = checks.count_duplicate_commits(records, "raw_duplicate_commits")
    return checks.sum_per_snapshot(
        raw_counts, checks.count_duplicate_commits(silver.dedup_commits(records))
    )


def query_check_null_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each snapshot's cleaned commits with a missing or unparseable timestamp."""
    return checks.count_null_timestamps(
        silver.select_distinct_commits(
            read_commits(spark, data_dir), "commit_timestamp"
        )
    )


def query_check_anonymous_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each snapshot's cleaned contributors with a null login."""
    return checks.count_anonymous_contributors(
        query_dedup_contributors(spark, data_dir)
    )


def query_dataset_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count of each Silver and Gold table from the input tables, without publishing them."""
    repositories = silver.query_silver_repositories(spark, data_dir)
    commits = silver.select_distinct_commits(
        read_commits(spark, data_dir), "author_login", "commit_timestamp"
    )
    contributors = query_dedup_contributors(spark, data_dir)
    datasets = {
        "repositories": repositories,
        "commits": commits,
        "contributors": contributors,
        **{
            name: build()
            for name, build in gold.get_report_builders(
                repositories, commits, contributors
            ).items()
        },
    }
    snapshots = union_by_name(
        records.select(SNAPSHOT_KEYS)
        for records in read_records(spark, data_dir).values()
    )
    return checks.dataset_row_counts(datasets, snapshots)


def _scan(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return bronze.explode_page_records(
        bronze.parse_pages(read_table_files(spark, data_dir), [source]), source
    )
