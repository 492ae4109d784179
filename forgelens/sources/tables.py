"""Readers for the Parquet input tables, each a file or a folder of files at ``<data_dir>/<name>.parquet``.

The stored ``repo`` column is renamed on read to ``repo_name``, the name used throughout the library.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forgelens.schemas import SOURCES, TABLE_SCHEMAS
from forgelens.sources import filesystem

MAX_BYTES_PER_BATCH = 16 * 2**30


def read_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unfiltered repository list of each snapshot."""
    return _read_table(spark, data_dir, "raw_repos")


def read_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw nested commit records. Rows with the same snapshot, repository and sha are duplicates."""
    return _read_table(spark, data_dir, "raw_commits")


def read_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each repository's all-time contributor list, per snapshot."""
    return _read_table(spark, data_dir, "raw_contributors")


def read_records(
    spark: SparkSession, data_dir: str, sources: Sequence[str] = SOURCES
) -> dict[str, DataFrame]:
    """Read the raw record tables, keyed by source."""
    return {source: _read_table(spark, data_dir, f"raw_{source}") for source in sources}


def read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a raw zone stored as a table with one row per file."""
    return _read_table(spark, data_dir, "raw_pages")


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the arguments of each extraction run."""
    return _read_table(spark, data_dir, "extraction_runs")


def read_recorded_api(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the API runs and their recorded responses."""
    return _read_table(spark, data_dir, "api_runs"), _read_table(
        spark, data_dir, "api_responses"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream, in size-limited micro-batches of at least one file each."""
    path = f"{data_dir}/{name}.parquet"
    if filesystem.is_file(spark, path):
        # The file source requires a folder or a glob, so match a single file with a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    return reader.parquet(path).withColumnRenamed("repo", "repo_name")


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return df.withColumnRenamed("repo", "repo_name")
