"""Land extraction runs in a raw zone.

Each job takes the zone and a DataFrame of runs; see ``runs.create_single_run`` for one organisation and date.
Landing overwrites only the files for the given source and snapshot.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgelens.functions.page_json import parse_page_items
from forgelens.functions.page_paths import source_folder
from forgelens.functions.times import format_timestamp
from forgelens.operators.joins import join_skewed
from forgelens.plans.extraction.pages import PageSource, snapshot_pages
from forgelens.plans.extraction.runs import get_latest_runs, window_start
from forgelens.plans.zone.inventory import build_extraction_summary, with_item_counts
from forgelens.schemas import (
    COMMITS,
    CONTRIBUTORS,
    REPOS,
    SNAPSHOT_KEYS,
    SNAPSHOT_REPO_KEYS,
    SOURCES,
)
from forgelens.sources.raw_zone import (
    RawZone,
    filter_valid_page_paths,
    with_unescaped_names,
)
from forgelens.sources.scratch import materialize, scratch_path
from forgelens.sources.tables import (
    read_commits,
    read_contributors,
    read_records,
    read_repos,
    read_runs,
)


def source_folders(runs: DataFrame, *sources: str) -> DataFrame:
    """Return the runs' distinct output folders for the given sources."""
    folders = (
        source_folder(F.col("org"), F.col("extract_date"), F.lit(source))
        for source in sources
    )
    return runs.select(F.explode(F.array(*folders))).distinct()


def landed_files(zone: RawZone, runs: DataFrame, *sources: str) -> DataFrame:
    """Read the files in the runs' source folders, with organisation and repository names unescaped."""
    return with_unescaped_names(zone.files(source_folders(runs, *sources)))


def land_repositories(
    zone: RawZone, runs: DataFrame, raw_repos: DataFrame
) -> DataFrame:
    """Land each run's selected repositories, and return each record's page and position."""
    runs = get_latest_runs(runs)
    contents = parse_page_items(
        F.col("body"), "id bigint, name string, pushed_at string"
    )
    pages = snapshot_pages(runs, {REPOS: raw_repos}).withColumn("contents", contents)
    landed = zone.replace(source_folders(runs, REPOS), pages)
    return landed.select(
        *SNAPSHOT_KEYS, "page", F.posexplode("contents").alias("index", "record")
    ).select(
        *SNAPSHOT_KEYS,
        "page",
        (F.col("index") + 1).alias("page_position"),
        F.col("record.id").alias("repo_id"),
        F.col("record.name").alias("repo_name"),
        "record.pushed_at",
    )


def land_commits(zone: RawZone, runs: DataFrame, raw_commits: DataFrame) -> DataFrame:
    """Land recent commits for in-scope repositories, and return the pages with their window start time."""
    runs = get_latest_runs(runs)
    landed = zone.replace(
        source_folders(runs, COMMITS), snapshot_pages(runs, {COMMITS: raw_commits})
    )
    commit_windows = runs.select(
        *SNAPSHOT_KEYS, format_timestamp(window_start()).alias("since")
    )
    return join_skewed(
        landed.select(*SNAPSHOT_REPO_KEYS, "page", "item_count"),
        commit_windows,
        SNAPSHOT_KEYS,
    )


def land_contributors(
    zone: RawZone, runs: DataFrame, raw_contributors: DataFrame
) -> DataFrame:
    """Land contributors for in-scope repositories, and return total and anonymous counts per page."""
    runs = get_latest_runs(runs)
    pages = with_item_counts(snapshot_pages(runs, {CONTRIBUTORS: raw_contributors}))
    landed = zone.replace(source_folders(runs, CONTRIBUTORS), pages)
    return landed.select(*SNAPSHOT_REPO_KEYS, "page", "item_count", "anonymous_count")


def land_snapshot(
    zone: RawZone,
    runs: DataFrame,
    page_source: PageSource,
    sources: Sequence[str] = SOURCES,
) -> DataFrame:
    """Execute each snapshot's latest run, and summarise the snapshots from their landed files.

    ``page_source`` returns the pages for ``sources``, from tables or from the API.
    """
    runs = materialize(get_latest_runs(runs), "runs")
    landed = zone.replace(source_folders(runs, *sources), page_source(runs))
    files = with_unescaped_names(zone.read(landed.select("path")))
    if other_sources := [source for source in SOURCES if source not in sources]:
        files = files.union(landed_files(zone, runs, *other_sources))
    return build_extraction_summary(files, expected=runs).drop("broken_pages")


def reland_commits(zone: RawZone, runs: DataFrame, raw_commits: DataFrame) -> DataFrame:
    """Land commits for every run of each snapshot in ``run_id`` order, and return the final counts per snapshot.

    Each iteration lands the next run of all snapshots as one batch, fully overwriting the previous run's output.
    Snapshots with no remaining runs are not read.
    """
    run_window = Window.partitionBy(SNAPSHOT_KEYS).orderBy("run_id")
    ranked_runs = materialize(
        runs.withColumn("turn", F.dense_rank().over(run_window)), "runs"
    )
    for run_rank in range(1, (ranked_runs.agg(F.max("turn")).first()[0] or 0) + 1):
        land_commits(zone, ranked_runs.filter(F.col("turn") == run_rank), raw_commits)

    pages = with_item_counts(filter_valid_page_paths(landed_files(zone, runs, COMMITS)))
    page_stats = pages.groupBy(SNAPSHOT_KEYS).agg(
        F.count_distinct("repo_name").alias("repo_count"),
        F.count("*").alias("page_count"),
        F.sum("item_count").alias("item_count"),
    )
    run_stats = runs.groupBy(SNAPSHOT_KEYS).agg(
        F.max("run_id").alias("run_id"), F.count("*").alias("run_count")
    )
    return run_stats.join(page_stats, SNAPSHOT_KEYS, "left").fillna(0)


def query_extract_repositories(
    spark: SparkSession, data_dir: str, raw_root: str | None = None
) -> DataFrame:
    """Land every organisation's most recently pushed active repositories, and list them by page."""
    return land_repositories(
        _open_zone(spark, raw_root),
        read_runs(spark, data_dir),
        read_repos(spark, data_dir),
    )


def query_extract_commits(
    spark: SparkSession, data_dir: str, raw_root: str | None = None
) -> DataFrame:
    """Land the commits in the lookback window for every in-scope repository, and list the pages."""
    return land_commits(
        _open_zone(spark, raw_root),
        read_runs(spark, data_dir),
        read_commits(spark, data_dir),
    )


def query_extract_contributors(
    spark: SparkSession, data_dir: str, raw_root: str | None = None
) -> DataFrame:
    """Land the contributors of every in-scope repository, and list the pages."""
    zone = _open_zone(spark, raw_root)
    return land_contributors(
        zone, read_runs(spark, data_dir), read_contributors(spark, data_dir)
    )


def query_land_snapshot(
    spark: SparkSession, data_dir: str, raw_root: str | None = None
) -> DataFrame:
    """Run the full extraction for every snapshot, and summarise the landed pages."""
    page_source = partial(snapshot_pages, offered=read_records(spark, data_dir))
    return land_snapshot(
        _open_zone(spark, raw_root), read_runs(spark, data_dir), page_source
    )


def query_reland_snapshot(
    spark: SparkSession, data_dir: str, raw_root: str | None = None
) -> DataFrame:
    """Land commits for all runs, with reruns overwriting earlier output, and return the final counts."""
    return reland_commits(
        _open_zone(spark, raw_root),
        read_runs(spark, data_dir),
        read_commits(spark, data_dir),
    )


def _open_zone(spark: SparkSession, raw_root: str | None) -> RawZone:
    """Open the zone at ``raw_root``, defaulting to a temporary zone that lasts for the application's lifetime."""
    return RawZone(spark, raw_root or scratch_path(spark, "raw"))
