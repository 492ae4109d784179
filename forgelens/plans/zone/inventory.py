"""Raw zone inventory: page manifests, snapshots, and ingested record counts per repository."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.functions import page_paths
from forgelens.functions.page_json import item_count, parse_page_items
from forgelens.functions.people import has_anonymous_type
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
    filter_pages,
    read_table_files,
    with_unescaped_names,
)
from forgelens.sources.scratch import scratch_path


class SnapshotNotFoundError(FileNotFoundError):
    """Raised when the raw zone has no pages for the requested organisation or date."""

    def __init__(self, org: str | None = None, extract_date: date | None = None):
        criteria = (f" of {org!r}" if org is not None else "") + (
            f" dated {extract_date}" if extract_date else ""
        )
        super().__init__(
            f"The raw zone has no pages{criteria}. Its root must be the folder that directly holds the org=... folders; "
            "if those lie in a folder for their service, such as raw/github, pass that one."
        )


def page_manifest(files: DataFrame) -> DataFrame:
    """Return the keys and size of every page of any source. Malformed pages have a null ``item_count``."""
    return filter_pages(files).select(
        "path",
        *SNAPSHOT_KEYS,
        "source",
        "repo_name",
        "page",
        item_count(F.col("body")).alias("item_count"),
        F.octet_length("body").cast("long").alias("size_bytes"),
    )


def with_item_counts(pages: DataFrame) -> DataFrame:
    """Add ``item_count`` for every page and ``anonymous_count`` for contributor pages."""
    is_contributor_page = F.col("source") == CONTRIBUTORS
    anonymous_contributors = F.filter(
        "people", lambda contributor: has_anonymous_type(contributor["type"])
    )
    count_columns = {
        "item_count": F.when(is_contributor_page, F.array_size("people")).otherwise(
            item_count(F.col("body"))
        ),
        "anonymous_count": F.array_size(anonymous_contributors).cast("long"),
    }
    contributors = F.when(
        is_contributor_page, parse_page_items(F.col("body"), "type string")
    )
    return (
        pages.withColumn("people", contributors)
        .withColumns(count_columns)
        .drop("people")
    )


def build_extraction_summary(
    files: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Count ingested records, including duplicates, per snapshot, source and repository.

    Every snapshot that has a page or appears in ``expected`` gets one ``repos`` row, whose count may be 0.
    Repository pages are counted at any path depth; commit and contributor pages only in a repository folder.
    """
    pages = with_item_counts(filter_pages(files)).withColumn(
        "is_broken", F.isnull("item_count")
    )
    source = F.col("source")
    is_counted = (source == REPOS) | page_paths.is_valid_page_location(
        source, F.col("repo_name")
    )
    repo_name = F.when(source != REPOS, F.col("repo_name")).alias("repo_name")
    page_stats = F.when(
        is_counted,
        F.struct(source, repo_name, "item_count", "anonymous_count", "is_broken"),
    )
    # Emit an extra null entry per page so every snapshot gets a repos row without affecting the counts.
    entries = pages.select(*SNAPSHOT_KEYS, F.inline(F.array(page_stats, F.lit(None))))
    if expected is not None:
        entries = entries.unionByName(
            expected.select(SNAPSHOT_KEYS), allowMissingColumns=True
        )
    return (
        entries.fillna({"source": REPOS, "item_count": 0, "anonymous_count": 0})
        .groupBy(*SNAPSHOT_KEYS, "source", "repo_name")
        .agg(
            F.sum("item_count").alias("item_count"),
            F.when(F.col("source") == CONTRIBUTORS, F.sum("anonymous_count")).alias(
                "anonymous_count"
            ),
            F.count_if("is_broken").alias("broken_pages"),
        )
    )


def sort_summary(summary: DataFrame) -> DataFrame:
    """Sort a summary for display by snapshot, source (repos, commits, contributors) and repository name."""
    return summary.orderBy(
        *SNAPSHOT_KEYS,
        F.array_position(F.lit(list(SOURCES)), F.col("source")),
        "repo_name",
    )


def get_latest_snapshots(files: DataFrame) -> DataFrame:
    """Return the latest snapshot for each organisation.

    ``is_default`` flags the organisation whose name sorts last. The ``body`` column is not required.
    """
    snapshots = (
        filter_pages(files).groupBy(SNAPSHOT_KEYS).agg(F.count("*").alias("page_count"))
    )
    default_org = filter_pages(files).agg(F.max("org")).scalar()
    latest_snapshots = snapshots.groupBy("org").agg(
        F.max("extract_date").alias("extract_date"),
        F.max_by("page_count", "extract_date").alias("page_count"),
        F.count("*").alias("snapshot_count"),
    )
    return latest_snapshots.withColumn("is_default", F.col("org") == default_org)


def resolve_snapshot(
    files: DataFrame, org: str | None = None, extract_date: date | None = None
) -> tuple[str, date]:
    """Resolve the snapshot to read, defaulting to the organisation that sorts last and its latest date."""
    pages = (
        filter_pages(files)
        if org is None
        else filter_pages(files).filter(F.col("org") == org)
    )
    matches_date = (
        F.lit(True) if extract_date is None else F.col("extract_date") == extract_date
    )
    latest_matching_date = F.max(F.when(matches_date, F.col("extract_date"))).alias(
        "extract_date"
    )
    snapshot = (
        pages.groupBy("org").agg(latest_matching_date).orderBy(F.desc("org")).first()
    )
    if snapshot is None or snapshot.extract_date is None:
        raise SnapshotNotFoundError(
            org if snapshot is None else snapshot.org, extract_date
        )
    return snapshot.org, snapshot.extract_date


def require_pages(zone: RawZone) -> None:
    """Raise :class:`SnapshotNotFoundError`, which describes the expected root, if the zone has no pages."""
    if filter_pages(zone.listing()).isEmpty():
        raise SnapshotNotFoundError()


def read_snapshot_files(
    zone: RawZone, org: str | None = None, extract_date: date | None = None
) -> DataFrame:
    """Read the files of the snapshot selected by :func:`resolve_snapshot`, without opening any others."""

    def get_listing_prefix(
        org: str | None, extract_date: date | None
    ) -> DataFrame | None:
        if org is None:
            return None
        snapshot = page_paths.snapshot_folder(F.lit(org), F.lit(extract_date))
        return zone.spark.range(1, numPartitions=1).select(
            F.coalesce(snapshot, page_paths.org_folder(F.lit(org)))
        )

    pages = filter_pages(
        with_unescaped_names(zone.listing(get_listing_prefix(org, extract_date)))
    )
    org, extract_date = resolve_snapshot(pages, org, extract_date)
    pages = pages.filter(
        (F.col("org") == org) & (F.col("extract_date") == extract_date)
    )
    return zone.files(
        pages.select(
            F.substring_index("path", "/", page_paths.SNAPSHOT_FOLDER_DEPTH)
        ).distinct()
    )


def summarize_snapshot(
    zone: RawZone, org: str | None = None, extract_date: date | None = None
) -> DataFrame:
    """Return one snapshot's extraction summary, or raise :class:`SnapshotNotFoundError` if it is missing."""
    return build_extraction_summary(read_snapshot_files(zone, org, extract_date))


def query_page_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw zone page with its keys and size, including empty and malformed pages."""
    return page_manifest(read_table_files(spark, data_dir))


def query_extraction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each raw zone snapshot by source and repository."""
    return build_extraction_summary(read_table_files(spark, data_dir))


def query_select_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default snapshots that jobs read when no date or organisation is given."""
    return get_latest_snapshots(read_table_files(spark, data_dir))


def query_raw_commit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ingested commit records per repository, before deduplication."""
    return _summarize_source(read_table_files(spark, data_dir), COMMITS).select(
        *SNAPSHOT_REPO_KEYS, "item_count"
    )


def query_raw_contributor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and anonymous contributor records ingested per repository."""
    summary = _summarize_source(read_table_files(spark, data_dir), CONTRIBUTORS)
    return summary.select(*SNAPSHOT_REPO_KEYS, "item_count", "anonymous_count")


def query_write_raw_zone(
    spark: SparkSession, data_dir: str, raw_root: str | None = None
) -> DataFrame:
    """Export the pages table to page files, then read them back to report item counts and sizes."""
    zone = RawZone(spark, raw_root or scratch_path(spark, "raw"))
    zone.write(filter_pages(read_table_files(spark, data_dir)).select("path", "body"))
    return page_manifest(zone.files()).select("path", "item_count", "size_bytes")


def _summarize_source(files: DataFrame, source: str) -> DataFrame:
    matches_source = F.col("source") == source
    return build_extraction_summary(files.filter(matches_source)).filter(matches_source)
