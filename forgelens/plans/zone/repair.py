"""Raw zone validation and restart planning after an aborted extraction or a bad upload."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.functions.page_json import item_count
from forgelens.functions.page_paths import (
    parent_folder,
    is_first_page,
    is_valid_page_location,
)
from forgelens.operators.joins import join_skewed
from forgelens.schemas import COMMITS, CONTRIBUTORS, REPOS, SNAPSHOT_KEYS, SOURCES
from forgelens.sources.raw_zone import read_table_files, filter_valid_page_paths
from forgelens.sources.scratch import materialize, scratch_path
from forgelens.sources.stored_table import StoredTable

_FOLDER_KEYS = [*SNAPSHOT_KEYS, "source", "repo_name"]


def compute_file_statuses(files: DataFrame) -> DataFrame:
    """Return each file's validation status (the first failed check, if any) and quarantine flag.

    A run writes page 1 first, so any page older than page 1 in the same folder is stale.
    """
    files_with_folder = files.withColumn("folder", parent_folder(F.col("path")))
    first_pages = files_with_folder.filter(is_first_page(F.col("path")))
    path_error = (
        F.when(F.isnull("extract_date"), "stray")
        .when(~F.col("source").isin(*SOURCES), "unknown_source")
        .when(~is_valid_page_location(F.col("source"), F.col("repo_name")), "misplaced")
    )
    file_checks = files_with_folder.select(
        "path",
        "folder",
        "written_at",
        path_error.alias("path_fault"),
        item_count(F.col("body")).alias("items"),
    )
    content_status = (
        F.when(F.isnull("items"), "broken")
        .when(F.col("written_at") < F.col("run_began_at"), "stale")
        .when(F.col("items") == 0, "empty")
        .otherwise("ok")
    )
    run_start_times = first_pages.select(
        "folder", F.col("written_at").alias("run_began_at")
    )
    return (
        join_skewed(file_checks, run_start_times, ["folder"], "left")
        .select("path", F.coalesce("path_fault", content_status).alias("status"))
        .withColumn("quarantined", ~F.col("status").isin("ok", "empty"))
    )


def quarantine_table(spark: SparkSession, warehouse: str) -> StoredTable:
    """Return the table that stores copies of files that failed validation."""
    return StoredTable(
        spark,
        f"{warehouse}/quarantined_files",
        ["path"],
        "path string, status string, body string",
    )


def validate_zone(files: DataFrame, warehouse: str) -> DataFrame:
    """Return each file's status and copy invalid files to quarantine, without modifying the raw zone.

    Files repaired since the last validation are removed from the quarantine table.
    """
    statuses = materialize(compute_file_statuses(files), "statuses")
    quarantine = quarantine_table(files.sparkSession, warehouse)
    # Materialize the invalid paths so Spark knows their size and can broadcast them instead of shuffling bodies.
    invalid_files = files.select("path", "body").join(
        materialize(statuses.filter("quarantined"), "faulty"), "path"
    )
    quarantine.replace(
        invalid_files, clear=quarantine.read().join(statuses, "path", "left_semi")
    )
    return statuses


def restart_plan(files: DataFrame) -> DataFrame:
    """Return the folders that need refetching, each with the page to resume from and the reason.

    Each page generates candidates for a folder's first gap: its own number, the next number, and
    page 1 of each required related folder. The first gap is the lowest candidate without a valid
    page, so two aggregations can find it without sorting each folder.
    """
    pages = filter_valid_page_paths(files).withColumn(
        "is_whole", item_count(F.col("body")).isNotNull()
    )
    source = F.col("source")
    repo_name = F.col("repo_name")
    page = F.col("page").cast("long")
    gap_candidates = F.array(
        _page_status_struct(source, repo_name, page, F.col("is_whole")),
        _page_status_struct(source, repo_name, page + 1),
        _page_status_struct(REPOS, None, 1),
        _page_status_struct(COMMITS, repo_name, 1),
        _page_status_struct(CONTRIBUTORS, repo_name, 1),
    )
    page_statuses = (
        pages.select(*SNAPSHOT_KEYS, F.inline(gap_candidates))
        .filter(is_valid_page_location(source, repo_name))
        .groupBy(*_FOLDER_KEYS, "number")
        .agg(F.max("is_whole").alias("is_whole"))
    )
    page_number = F.col("number")
    page_exists = F.col("is_whole").isNotNull()
    gap_page = F.when(
        (page_number >= 1) & ~F.col("is_whole").eqNullSafe(True), page_number
    )
    folder_stats = page_statuses.groupBy(_FOLDER_KEYS).agg(
        F.min(gap_page).cast("int").alias("resume_page"),
        F.max(F.when(page_exists, page_number)).cast("int").alias("last_page"),
        F.min_by(page_exists, gap_page).alias("gap_has_file"),
    )
    is_absent = F.isnull("last_page")
    reason = (
        F.when(is_absent, "absent")
        .when(F.col("gap_has_file"), "broken")
        .otherwise("missing")
    )
    incomplete_folders = folder_stats.filter(
        is_absent | (F.col("resume_page") <= F.col("last_page"))
    )
    return incomplete_folders.withColumn("reason", reason).drop("gap_has_file")


def query_validate_raw_zone(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Validate every raw zone file, quarantining unexpected files and malformed or stale pages."""
    return validate_zone(
        read_table_files(spark, data_dir), warehouse or scratch_path(spark, "warehouse")
    )


def query_extraction_restart_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List incomplete raw zone folders and the page to resume each one from."""
    return restart_plan(read_table_files(spark, data_dir))


def _page_status_struct(
    source: Column | str,
    repo_name: Column | None,
    page_number: Column | int,
    is_valid: Column | None = None,
) -> Column:
    """Build a candidate page's status struct. ``is_whole`` is null unless the page itself generated the candidate."""
    return F.struct(
        F.lit(source).alias("source"),
        F.lit(repo_name).cast("string").alias("repo_name"),
        F.lit(page_number).cast("long").alias("number"),
        F.lit(is_valid).cast("boolean").alias("is_whole"),
    )
