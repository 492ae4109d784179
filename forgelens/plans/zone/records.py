"""Compaction and schema profiling of raw JSON records, including undeclared fields."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.functions.page_json import parse_page_items_lossless, parse_page_items
from forgelens.operators.joins import join_skewed, union_by_name
from forgelens.schemas import SNAPSHOT_KEYS
from forgelens.sources.raw_zone import read_table_files, filter_valid_page_paths
from forgelens.sources.scratch import materialize, scratch_path
from forgelens.sources.stored_table import StoredTable

_LINEAGE_COLUMNS = [*SNAPSHOT_KEYS, "source", "repo_name", "page"]
_PAGE_VERSION_KEYS = ["path", "page_digest"]
_SHAPE_COLUMNS = ["source", "shape", "record_count", "first_seen", "last_seen"]


class CompactionError(RuntimeError):
    """Raised when the written record counts do not match the source pages."""


def record_table(spark: SparkSession, warehouse: str) -> StoredTable:
    """Return the compacted records table, partitioned by source and date and keyed by page path."""
    schema = (
        "path string, page_position int, org string, extract_date date, source string, repo_name string, "
        "page int, record string, field_count int, page_digest bigint"
    )
    return StoredTable(
        spark,
        f"{warehouse}/raw_records",
        ["path"],
        schema,
        partition_by=["source", "extract_date"],
    )


def compact_zone(files: DataFrame, warehouse: str) -> DataFrame:
    """Incrementally compact the snapshots in ``files`` into the records table and return its contents.

    Only new or changed pages are parsed and written, so reruns are idempotent. Records are deleted
    if their page has since been removed or become malformed. Written record counts are reconciled
    against the source pages before the write is committed.
    """
    table = record_table(files.sparkSession, warehouse)
    stored_pages = table.read().select(*SNAPSHOT_KEYS, *_PAGE_VERSION_KEYS).distinct()
    pages = materialize(
        filter_valid_page_paths(files)
        .withColumn("page_digest", F.xxhash64("body"))
        .join(
            stored_pages.select(*_PAGE_VERSION_KEYS, F.lit(True).alias("is_stored")),
            _PAGE_VERSION_KEYS,
            "left",
        )
        .withColumn(
            "records",
            F.when(F.isnull("is_stored"), parse_page_items_lossless(F.col("body"))),
        )
        .select(*_PAGE_VERSION_KEYS, *_LINEAGE_COLUMNS, "records"),
        "pages",
    )
    records = pages.select(
        "*", F.posexplode("records").alias("index", "record")
    ).withColumns(
        {
            "page_position": F.col("index") + 1,
            "field_count": F.array_size(F.json_object_keys("record")),
        }
    )
    stored_in_scope = join_skewed(
        stored_pages, pages.select(SNAPSHOT_KEYS).distinct(), SNAPSHOT_KEYS, "left_semi"
    )
    stale_pages = stored_in_scope.join(pages, _PAGE_VERSION_KEYS, "left_anti")
    table.replace(
        records, clear=stale_pages, check=partial(check_written_counts, pages)
    )
    return table.read().drop("page_digest")


def check_written_counts(pages: DataFrame, written: DataFrame) -> None:
    """Raise :class:`CompactionError` if a page's ``written`` row count differs from its number of ``records``."""
    expected_counts = pages.select("path", F.array_size("records").alias("balance"))
    count_deltas = expected_counts.unionByName(
        written.select("path", F.lit(-1).alias("balance"))
    )
    mismatch = (
        count_deltas.groupBy("path")
        .agg(F.sum("balance").alias("balance"))
        .filter("balance != 0")
        .first()
    )
    if mismatch is not None:
        raise CompactionError(
            f"The records written for {mismatch.path} are off by {-mismatch.balance}"
        )


def profile_fields(files: DataFrame) -> DataFrame:
    """Count records per source, dotted field path and JSON type, with first and last seen dates.

    There are few distinct schemas, so records are first grouped by schema hash. Only one sample
    per schema is then flattened, one nesting level at a time, until no nested objects remain.
    """
    record_json = F.explode(parse_page_items(F.col("body"))).alias("object")
    schema_hash = F.md5(
        F.coalesce(F.schema_of_variant(F.try_parse_json("object")), "object")
    ).alias("shape")
    schema_samples = materialize(
        filter_valid_page_paths(files)
        .select("source", "extract_date", record_json)
        .groupBy("source", schema_hash)
        .agg(
            F.min("object").alias("object"),
            F.count("*").alias("record_count"),
            F.min("extract_date").alias("first_seen"),
            F.max("extract_date").alias("last_seen"),
        ),
        "shapes",
    )
    fields_by_depth = [
        _explode_json_fields(
            schema_samples.withColumn("field", F.lit(None).cast("string"))
        )
    ]
    while not fields_by_depth[-1].dropna(subset=["object"]).isEmpty():
        fields_by_depth.append(
            materialize(_explode_json_fields(fields_by_depth[-1]), "fields")
        )

    source_totals = schema_samples.groupBy("source").agg(
        F.sum("record_count").alias("source_records")
    )
    field_stats = (
        union_by_name(fields_by_depth)
        # A key containing a dot can collide with a nested field path; deduplicate to count each record once.
        .dropDuplicates(["source", "shape", "field", "json_type"])
        .groupBy("source", "field", "json_type")
        .agg(
            F.sum("record_count").alias("record_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    record_share = (F.col("record_count") / F.col("source_records")).alias(
        "record_share"
    )
    return join_skewed(field_stats, source_totals, ["source"]).select(
        "source",
        "field",
        "json_type",
        "record_count",
        record_share,
        "first_seen",
        "last_seen",
    )


def query_compact_raw_zone(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compact the raw zone's small page files into one table of full records with lineage columns."""
    return compact_zone(
        read_table_files(spark, data_dir), warehouse or scratch_path(spark, "warehouse")
    )


def query_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields and types the API returned and when, to detect schema drift."""
    return profile_fields(read_table_files(spark, data_dir))


def _explode_json_fields(objects: DataFrame) -> DataFrame:
    """Explode each JSON ``object`` into one row per field, keeping nested objects as JSON strings."""
    fields = objects.select(
        "*",
        F.explode(F.from_json("object", "map<string, variant>")).alias("key", "value"),
    )
    return fields.withColumn("json_type", _json_type(F.col("value"))).select(
        *_SHAPE_COLUMNS,
        F.concat_ws(".", "field", "key").alias("field"),
        "json_type",
        F.when(F.col("json_type") == "object", F.to_json("value")).alias("object"),
    )


def _json_type(value: Column) -> Column:
    variant_type = F.lower(F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0))
    return (
        F.when(variant_type.isNull() | (variant_type == "void"), "null")
        .when(variant_type.isin("string", "boolean", "object", "array"), variant_type)
        .otherwise("number")
    )
