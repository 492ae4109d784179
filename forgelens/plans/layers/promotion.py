"""Promote each organisation's latest valid snapshot to the live tables.

Every snapshot is validated before any of its data is published. Snapshots that fail validation or are older than the
live one are not promoted. The live tables hold one snapshot per organisation and can be read as plain Parquet.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.defaults import REPO_LIMIT
from forgelens.operators.joins import join_skewed
from forgelens.operators.ranking import first_per_key
from forgelens.plans.history.snapshots import split_off_latest_snapshot
from forgelens.plans.layers import analytics, bronze, checks, previews, silver
from forgelens.plans.zone.inventory import require_pages
from forgelens.schemas import COMMITS, SNAPSHOT_KEYS, SOURCES
from forgelens.sources.raw_zone import (
    RawZone,
    read_table_files,
    filter_valid_page_paths,
)
from forgelens.sources.scratch import materialize, scratch_path
from forgelens.sources.stored_table import StoredTable

log = logging.getLogger(__name__)

PREVIEW_TABLE = "repository_preview"

_COUNT_COLUMNS = [
    "broken_pages",
    *(f"bronze_{source}" for source in SOURCES),
    "silver_commits",
    "undated_commits",
]
_VERSION_SCHEMA = "org string, extract_date date, digest bigint"


def live_table(spark: SparkSession, warehouse: str, name: str) -> StoredTable:
    """Return a live table (Silver, Gold, ``checks`` or repository preview) holding each organisation's current snapshot."""
    return StoredTable(spark, f"{warehouse}/live/{name}", ["org"])


def verify_snapshots(parsed_pages: DataFrame) -> DataFrame:
    """Validate each snapshot and return its counts, a ``digest`` of its records and a ``passed`` flag.

    A snapshot passes if no source is empty, no page is malformed, and every commit has a timestamp in at least one record.
    """
    page_stats = bronze.count_pages_and_records(
        parsed_pages, F.bit_xor(F.xxhash64("path", *SOURCES)).alias("digest")
    )
    commit_stats = (
        silver.flatten_commits(bronze.explode_page_records(parsed_pages, COMMITS))
        .groupBy(silver.SNAPSHOT_COMMIT_KEYS)
        .agg(F.bool_and(F.isnull("commit_timestamp")).alias("is_undated"))
        .groupBy(SNAPSHOT_KEYS)
        .agg(
            F.count("*").alias("silver_commits"),
            F.count_if("is_undated").alias("undated_commits"),
        )
    )
    is_complete = F.least(*(f"bronze_{source}" for source in SOURCES)) > 0
    has_no_errors = F.col("broken_pages") + F.col("undated_commits") == 0
    return checks.sum_per_snapshot(page_stats, commit_stats).withColumn(
        "passed", is_complete & has_no_errors
    )


def promote_snapshots(
    files: DataFrame, warehouse: str, repo_limit: int = REPO_LIMIT
) -> DataFrame:
    """Validate and promote the snapshots in ``files``; return check results and ``is_current`` for all snapshots seen so far.

    A snapshot is marked current only after all its tables are written, so promotion is idempotent: a rerun
    completes an interrupted publish and is otherwise a no-op.
    """
    spark = files.sparkSession
    counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    results_table = StoredTable(
        spark,
        f"{warehouse}/snapshot_verdicts",
        SNAPSHOT_KEYS,
        f"{_VERSION_SCHEMA}, {counts_ddl}, passed boolean",
    )
    current_table = StoredTable(
        spark, f"{warehouse}/current_snapshots", ["org"], _VERSION_SCHEMA
    )

    parsed_pages = bronze.load_pages(files, warehouse)
    candidates = results_table.replace(verify_snapshots(parsed_pages))
    log.info(
        "Snapshots by whether they passed: %s",
        dict(candidates.groupBy("passed").count().collect()),
    )
    latest_valid = first_per_key(
        candidates.filter("passed"), ["org"], [F.desc("extract_date")]
    ).alias("offer")
    is_up_to_date = (
        "live.extract_date > offer.extract_date OR live.digest = offer.digest"
    )
    pending = latest_valid.join(
        current_table.read().alias("live"),
        F.expr(f"live.org = offer.org AND ({is_up_to_date})"),
        "left_anti",
    )
    pending = materialize(pending, "due")
    if not pending.isEmpty():
        publish = partial(
            analytics.publish, partial(live_table, spark, warehouse), pending
        )
        tables = analytics.publish_layers(
            join_skewed(parsed_pages, pending, SNAPSHOT_KEYS, "left_semi"),
            publish,
            repo_limit,
        )
        publish(PREVIEW_TABLE, previews.repository_preview(tables["repositories"]))
        current_table.replace(pending)

    flagged = results_table.read().join(
        current_table.read().select(*SNAPSHOT_KEYS, F.lit(True).alias("is_current")),
        SNAPSHOT_KEYS,
        "left",
    )
    return flagged.select(
        *SNAPSHOT_KEYS,
        *_COUNT_COLUMNS,
        "passed",
        F.isnotnull("is_current").alias("is_current"),
    )


def promote_zone(
    zone: RawZone, warehouse: str, repo_limit: int = REPO_LIMIT
) -> DataFrame:
    """Run :func:`promote_snapshots` on every file in a raw zone. Fails if the zone has no pages."""
    require_pages(zone)
    return promote_snapshots(zone.files(), warehouse, repo_limit)


def query_promote_snapshots(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Run promotion on the earlier snapshots and then the latest; report which passed validation and which are live."""
    warehouse = warehouse or scratch_path(spark, "warehouse")
    earlier_files, latest_files = split_off_latest_snapshot(
        filter_valid_page_paths(read_table_files(spark, data_dir))
    )
    promote_snapshots(earlier_files, warehouse)
    return promote_snapshots(latest_files, warehouse)
