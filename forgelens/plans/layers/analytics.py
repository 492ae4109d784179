"""End-to-end analytics job: read page files and publish Silver tables, Gold tables and data quality checks."""

import logging
import operator
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.defaults import REPO_LIMIT
from forgelens.operators.concurrency import run_concurrently
from forgelens.plans.layers import bronze, checks, gold, silver
from forgelens.schemas import COMMITS, CONTRIBUTORS, REPOS, SNAPSHOT_KEYS, SOURCES
from forgelens.sources.raw_zone import read_table_files
from forgelens.sources.scratch import scratch_path
from forgelens.sources.stored_table import StoredTable

log = logging.getLogger(__name__)

# Writes a DataFrame to the named table and returns the stored rows.
Publisher = Callable[[str, DataFrame], DataFrame]

_TABLES_WITHOUT_ROW_COUNTS = (
    "contributor_timeline",
    "contributor_concentration",
    "checks",
)


def published_table(spark: SparkSession, warehouse: str, name: str) -> StoredTable:
    """Return a snapshot-keyed table written by :func:`run_analytics`: Silver, Gold, ``bronze_counts`` or ``checks``."""
    keys = ["org", "snapshot_date"] if name == "contributors" else SNAPSHOT_KEYS
    return StoredTable(spark, f"{warehouse}/{name}", keys)


def run_analytics(
    files: DataFrame, warehouse: str, repo_limit: int = REPO_LIMIT
) -> DataFrame:
    """Analyse every snapshot in ``files``, publish its tables, and return their row counts.

    Pages are parsed once and Gold is built from the stored Silver tables, so no report re-reads
    the JSON. Republishing a snapshot overwrites its rows and leaves other snapshots unchanged.
    Malformed pages and failed checks are stored and logged; neither fails the job.
    """
    table_of = partial(published_table, files.sparkSession, warehouse)
    parsed = bronze.load_pages(files, warehouse)
    snapshots = publish(
        table_of,
        parsed.select(SNAPSHOT_KEYS).distinct(),
        "bronze_counts",
        bronze.count_pages_and_records(parsed),
    )
    tables = publish_layers(parsed, partial(publish, table_of, snapshots), repo_limit)
    _log_findings(snapshots, tables["checks"])
    tables_to_count = {
        name: tables[name]
        for name in sorted(tables)
        if name not in _TABLES_WITHOUT_ROW_COUNTS
    }
    readable_snapshots = snapshots.filter(
        F.col("pages") > F.col("broken_pages")
    ).select(SNAPSHOT_KEYS)
    return checks.dataset_row_counts(tables_to_count, readable_snapshots)


def publish(
    table_of: Callable[[str], StoredTable],
    snapshots: DataFrame,
    name: str,
    rows: DataFrame,
) -> DataFrame:
    """Overwrite ``snapshots`` in the named table, then retire superseded data so its files can be read directly."""
    table = table_of(name)
    stored = table.replace(
        rows, clear=snapshots.withColumn("snapshot_date", F.col("extract_date"))
    )
    table.retire_superseded()
    return stored


def publish_layers(
    parsed: DataFrame, publisher: Publisher, repo_limit: int = REPO_LIMIT
) -> dict[str, DataFrame]:
    """Build and publish Silver, Gold and the checks from parsed pages, and return the stored rows by table name.

    Each table is built from its stored upstream tables, so commits are cleaned, counted and ranked once.
    """
    raw = {source: bronze.explode_page_records(parsed, source) for source in SOURCES}
    tables: dict[str, DataFrame] = {}

    def publish_tables(**builders: Callable[[], DataFrame]) -> None:
        stored = run_concurrently(
            parsed.sparkSession,
            lambda name: publisher(name, builders[name]()),
            list(builders),
        )
        tables.update(zip(builders, stored))

    publish_tables(
        repositories=lambda: silver.clean_repositories(raw[REPOS], repo_limit)
    )
    publish_tables(
        commits=lambda: silver.clean_commits(raw[COMMITS], tables["repositories"]),
        contributors=lambda: silver.clean_contributors(
            raw[CONTRIBUTORS], tables["repositories"]
        ),
    )
    report_builders = gold.get_report_builders(**tables)
    build_activity = report_builders.pop("repo_activity")
    build_behavior = report_builders.pop("contributor_behavior")

    def build_popularity_vs_activity() -> DataFrame:
        publish_tables(repo_activity=build_activity)
        return gold.popularity_vs_activity(
            tables["repositories"], tables["repo_activity"]
        )

    def publish_author_reports() -> None:
        behavior = build_behavior()
        author_reports = {
            "contributor_behavior": behavior,
            **gold.split_behavior(behavior),
        }
        publish_tables(
            **{name: partial(author_reports.get, name) for name in author_reports}
        )

    report_builders["popularity_vs_activity"] = build_popularity_vs_activity
    report_builders["checks"] = lambda: checks.final_checks(
        raw[COMMITS], tables["commits"], tables["contributors"]
    )
    run_concurrently(
        parsed.sparkSession,
        operator.call,
        [publish_author_reports, partial(publish_tables, **report_builders)],
    )
    return tables


def query_run_analytics(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Analyse and publish every snapshot in the raw zone, and return the row counts of each table."""
    return run_analytics(
        read_table_files(spark, data_dir), warehouse or scratch_path(spark, "warehouse")
    )


def _log_findings(snapshots: DataFrame, check_results: DataFrame) -> None:
    count_columns = (
        "broken_pages",
        "duplicate_commits",
        "null_commit_timestamps",
        "anonymous_contributors",
    )
    summary = (
        snapshots.unionByName(check_results, allowMissingColumns=True)
        .agg(
            F.count_if(~F.col("passed")).alias("failed_snapshots"),
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns),
        )
        .first()
    )
    level = (
        logging.WARNING
        if summary.failed_snapshots or summary.broken_pages
        else logging.INFO
    )
    log.log(level, "Published with %s", summary.asDict())
