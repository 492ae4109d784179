"""Append-only commit tables: commits ingested from incoming page files, and a globally deduplicated feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from forgelens.plans.layers import bronze
from forgelens.plans.layers.silver import SNAPSHOT_COMMIT_KEYS, flatten_commits
from forgelens.schemas import COMMIT_KEYS, COMMITS, SNAPSHOT_REPO_KEYS
from forgelens.sources.raw_zone import with_path_keys
from forgelens.sources.scratch import scratch_path
from forgelens.sources.tables import stream_table
from forgelens.streaming.dedup import deduplicate_rows
from forgelens.streaming.runner import await_all, start_append_stream

INGESTED_COMMITS = "ingested_commits"
REJECTED_PAGES = "rejected_pages"
NEW_COMMITS = "new_commits"

_SCHEMAS = {
    INGESTED_COMMITS: (
        "org string, extract_date date, repo_name string, sha string, "
        "author_login string, commit_timestamp timestamp, message string"
    ),
    REJECTED_PAGES: "path string, org string, extract_date date, source string, body string",
    NEW_COMMITS: (
        "org string, repo_name string, sha string, extract_date date, author_login string, commit_timestamp timestamp"
    ),
}


def read_feed(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read all rows of the append-only table ``name``."""
    return spark.read.schema(_SCHEMAS[name]).parquet(f"{warehouse}/{name}")


def start_page_ingest(
    files: DataFrame, warehouse: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Append commits from page files, deduplicated per snapshot, and quarantine malformed pages."""
    parsed_pages = bronze.parse_pages(files, [COMMITS])
    commits = (
        flatten_commits(bronze.explode_page_records(parsed_pages, COMMITS))
        .select(
            *SNAPSHOT_REPO_KEYS, "sha", "author_login", "commit_timestamp", "message"
        )
        .dropna(subset=["sha"])
        .dropDuplicates(SNAPSHOT_COMMIT_KEYS)
    )
    return [
        start_append_stream(commits, warehouse, INGESTED_COMMITS, interval),
        start_append_stream(
            bronze.broken_pages(parsed_pages), warehouse, REJECTED_PAGES, interval
        ),
    ]


def start_commit_feed(
    raw_commits: DataFrame, warehouse: str, interval: str | None = None
) -> StreamingQuery:
    """Append each commit when it is first seen, deduplicating across snapshots."""
    commits = flatten_commits(raw_commits).select(
        *COMMIT_KEYS, "extract_date", "author_login", "commit_timestamp"
    )
    return start_append_stream(
        deduplicate_rows(commits, COMMIT_KEYS), warehouse, NEW_COMMITS, interval
    )


def query_stream_commit_pages(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Ingest all available commit pages and return the cleaned commit table."""
    warehouse = warehouse or scratch_path(spark, "warehouse")
    await_all(
        *start_page_ingest(
            with_path_keys(stream_table(spark, data_dir, "raw_pages")), warehouse
        )
    )
    return read_feed(spark, warehouse, INGESTED_COMMITS)


def query_stream_new_commits(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Deduplicate overlapping snapshots and return a feed with exactly one row per commit."""
    warehouse = warehouse or scratch_path(spark, "warehouse")
    await_all(
        start_commit_feed(stream_table(spark, data_dir, "raw_commits"), warehouse)
    )
    return read_feed(spark, warehouse, NEW_COMMITS)
