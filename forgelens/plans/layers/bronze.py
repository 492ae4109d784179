"""Bronze layer: records parsed from page files, typed but otherwise unmodified, with lineage columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.functions.page_json import parse_page_items
from forgelens.schemas import (
    COMMITS,
    CONTRIBUTORS,
    RECORD_FIELDS,
    REPOS,
    SNAPSHOT_KEYS,
    SNAPSHOT_REPO_KEYS,
    SOURCES,
)
from forgelens.sources.raw_zone import read_table_files, filter_valid_page_paths
from forgelens.sources.scratch import materialize, scratch_path
from forgelens.sources.stored_table import StoredTable

_MAX_PAGE_LENGTH = 2**31


def parse_pages(files: DataFrame, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Parse the pages of the given sources with their declared schemas.

    The result has one row per page and one array column per source. A page that is not a single complete
    JSON array is malformed and yields no records. Only malformed pages retain their ``body``.
    """
    pages = filter_valid_page_paths(files).filter(F.col("source").isin(*sources))
    items = {
        name: F.when(
            F.col("source") == name,
            parse_page_items(F.col("body"), RECORD_FIELDS[name]),
        )
        for name in sources
    }
    is_malformed = F.coalesce(*(F.array_size(name) for name in sources)).isNull()
    return pages.withColumns(items).withColumn(
        "body", F.when(is_malformed, F.col("body"))
    )


def arrival_position(page: Column, index: Column) -> Column:
    """Return a ``list_position`` that orders records by page number, then by index within the page."""
    return (page.cast("long") * _MAX_PAGE_LENGTH + index).alias("list_position")


def explode_page_records(parsed: DataFrame, source: str) -> DataFrame:
    """Explode a source's pages into one row per record, with its input table's schema plus ``source_file``."""
    lineage = [
        F.col("path").alias("source_file"),
        *(SNAPSHOT_KEYS if source == REPOS else SNAPSHOT_REPO_KEYS),
    ]
    # With an inner explode, Spark would infer a filter on the array size and parse the page again to evaluate it.
    records = parsed.select(
        "*", F.posexplode_outer(source).alias("index", "record")
    ).dropna(subset=["index"])
    return records.select(
        *lineage, "record.*", arrival_position(F.col("page"), F.col("index"))
    )


def count_pages_and_records(parsed: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count pages, malformed pages and each source's records per snapshot, along with any ``extra_aggs``."""
    record_counts = (
        F.coalesce(F.sum(F.array_size(source)), F.lit(0)).alias(f"bronze_{source}")
        for source in SOURCES
    )
    return parsed.groupBy(SNAPSHOT_KEYS).agg(
        F.count("*").alias("pages"),
        F.count("body").alias("broken_pages"),
        *record_counts,
        *extra_aggs,
    )


def broken_pages(parsed: DataFrame) -> DataFrame:
    """Return the pages that failed to parse because they are truncated, empty or not an array."""
    return parsed.filter(F.col("body").isNotNull()).select(
        "path", *SNAPSHOT_KEYS, "source", "body"
    )


def broken_page_table(spark: SparkSession, warehouse: str) -> StoredTable:
    """Return the quarantine table for malformed pages. Reloading a snapshot's source overwrites its entries."""
    schema = "path string, org string, extract_date date, source string, body string"
    return StoredTable(
        spark, f"{warehouse}/broken_pages", [*SNAPSHOT_KEYS, "source"], schema
    )


def load_pages(
    files: DataFrame, warehouse: str, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Read and parse each page once, quarantine the malformed ones, and return the parsed pages."""
    parsed = materialize(parse_pages(files, sources), "bronze")
    loaded_keys = (
        parsed.select(SNAPSHOT_KEYS)
        .distinct()
        .withColumn("source", F.explode(F.lit(list(sources))))
    )
    broken_page_table(files.sparkSession, warehouse).replace(
        broken_pages(parsed), clear=loaded_keys
    )
    return parsed


def query_bronze_repos(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load all repository records from the raw zone, with their source file and snapshot."""
    return _load_source(spark, data_dir, warehouse, REPOS)


def query_bronze_commits(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load and flatten all commit records from the raw zone, taking the repository from the file path."""
    return _load_source(spark, data_dir, warehouse, COMMITS).select(
        "source_file",
        *SNAPSHOT_REPO_KEYS,
        "sha",
        *(
            F.col(f"author.{field}").alias(f"author_{field}")
            for field in ("login", "id")
        ),
        *(
            F.col(f"commit.author.{field}").alias(f"commit_author_{field}")
            for field in ("name", "email", "date")
        ),
        "commit.message",
    )


def query_bronze_contributors(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load all contributor records from the raw zone, including anonymous contributors."""
    return _load_source(spark, data_dir, warehouse, CONTRIBUTORS)


def _load_source(
    spark: SparkSession, data_dir: str, warehouse: str | None, source: str
) -> DataFrame:
    parsed = load_pages(
        read_table_files(spark, data_dir),
        warehouse or scratch_path(spark, "warehouse"),
        [source],
    )
    return explode_page_records(parsed, source).drop("list_position")
