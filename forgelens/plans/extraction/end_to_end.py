"""Run extraction and analysis as one job, from source records to the popularity-versus-activity report."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.operators.joins import join_skewed
from forgelens.plans.extraction.landing import landed_files, source_folders
from forgelens.plans.extraction.pages import PageSource, snapshot_pages
from forgelens.plans.extraction.runs import get_latest_runs
from forgelens.plans.layers import bronze, gold, silver
from forgelens.plans.layers.analytics import published_table
from forgelens.schemas import COMMITS, REPOS, SNAPSHOT_KEYS, SOURCES, TABLE_SCHEMAS
from forgelens.sources.raw_zone import RawZone, filter_pages, with_unescaped_names
from forgelens.sources.scratch import materialize, scratch_path
from forgelens.sources.stored_table import StoredTable
from forgelens.sources.tables import read_records, read_runs

# Columns that identify a run. Excludes started_at, the only value that changes on a restart.
_RUN_IDENTITY_COLUMNS = [
    *SNAPSHOT_KEYS,
    "run_id",
    "repo_limit",
    "window_days",
    "deep_dive_repos",
    "since",
]


def land_pending(
    zone: RawZone, warehouse: str, runs: DataFrame, page_source: PageSource
) -> None:
    """Land the runs, skipping those already recorded in the warehouse for this zone whose pages still exist."""
    schema = f"{TABLE_SCHEMAS['extraction_runs']}, raw_root string, page_count bigint"
    run_log = StoredTable(
        zone.spark, f"{warehouse}/landed_runs", [*SNAPSHOT_KEYS, "raw_root"], schema
    )

    def build_log_entries(target_runs: DataFrame, pages: DataFrame) -> DataFrame:
        page_counts = pages.groupBy(SNAPSHOT_KEYS).agg(F.count("*").alias("page_count"))
        return target_runs.join(page_counts, SNAPSHOT_KEYS, "left").withColumn(
            "raw_root", F.lit(zone.root)
        )

    zone_state = build_log_entries(
        get_latest_runs(runs),
        filter_pages(
            with_unescaped_names(zone.listing(source_folders(runs, *SOURCES)))
        ),
    )
    pending = join_skewed(
        zone_state,
        run_log.read(),
        [*_RUN_IDENTITY_COLUMNS, "raw_root", "page_count"],
        "left_anti",
    )
    pending = materialize(pending.select(runs.columns), "runs")
    if not pending.isEmpty():
        run_log.replace(
            build_log_entries(
                pending,
                zone.replace(source_folders(pending, *SOURCES), page_source(pending)),
            )
        )


def report_popularity(zone: RawZone, warehouse: str, runs: DataFrame) -> DataFrame:
    """Publish the popularity-versus-activity report for the runs' snapshots, using only their landed pages."""
    sources = (REPOS, COMMITS)
    parsed_pages = bronze.load_pages(
        landed_files(zone, runs, *sources), warehouse, sources
    )
    repositories = silver.clean_repositories(
        bronze.explode_page_records(parsed_pages, REPOS)
    )
    activity = gold.repo_activity(
        silver.select_distinct_commits(
            bronze.explode_page_records(parsed_pages, COMMITS)
        )
    )
    report = published_table(zone.spark, warehouse, "popularity_vs_activity")
    published = report.replace(
        gold.popularity_vs_activity(repositories, activity), clear=runs
    )
    report.retire_superseded()
    return published


def extract_and_report(
    zone: RawZone, warehouse: str, runs: DataFrame, page_source: PageSource
) -> DataFrame:
    """Land the runs and publish their report. A restart skips runs that have already landed."""
    land_pending(zone, warehouse, runs, page_source)
    return report_popularity(zone, warehouse, runs)


def query_extract_and_report(
    spark: SparkSession,
    data_dir: str,
    raw_root: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Land every snapshot, read it back, and compare stars with commit activity for each selected repository."""
    page_source = partial(snapshot_pages, offered=read_records(spark, data_dir))
    warehouse = warehouse or scratch_path(spark, "warehouse")
    zone = RawZone(spark, raw_root or f"{warehouse}/raw")
    return extract_and_report(zone, warehouse, read_runs(spark, data_dir), page_source)
