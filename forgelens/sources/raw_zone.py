"""The raw zone: API pages stored as JSON files, read and written on the executors.

Spark's built-in file source is unsuitable here. Its writer cannot name a file ``page=001.json``,
and its reader collects the full listing on the driver and skips the zero-length and hidden files
that validation needs. Instead, paths are handled as rows: they are listed level by level, repartitioned
across the cluster and then opened. Downstream processing uses ordinary DataFrame operations.

Jobs take a zone as a *files* DataFrame with ``path``, ``written_at`` and ``body``, plus the keys parsed
from the path: ``org``, ``extract_date``, ``source``, ``repo_name`` and ``page``. It can be read from a
folder (:class:`RawZone`) or from a table (:func:`read_table_files`).
"""

from collections.abc import Callable
from contextlib import AbstractContextManager, ExitStack
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from forgelens.functions import page_paths
from forgelens.operators.concurrency import run_concurrently
from forgelens.operators.joins import join_skewed
from forgelens.session import get_parallelism, temporary_setting
from forgelens.sources import filesystem, page_io, tables
from forgelens.sources.scratch import materialize, staged

# Pickle the task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(page_io)

# Maximum number of subfolders per folder that a task lists itself instead of redistributing them.
_NARROW_FOLDER = 4

# Approximate Arrow batch size for write tasks. Spark's default would put thousands of pages in one batch.
_BYTES_PER_WRITE_BATCH = "2m"


def with_path_keys(files: DataFrame) -> DataFrame:
    """Add the key columns parsed from each file's path."""
    return files.withColumns(page_paths.parse_path_keys(F.col("path")))


def with_unescaped_names(files: DataFrame) -> DataFrame:
    """Unescape ``org`` and ``repo_name``, which are escaped at ingestion for use as folder names."""
    return files.withColumns(
        {name: page_paths.unescape_name(F.col(name)) for name in ("org", "repo_name")}
    )


def filter_pages(files: DataFrame) -> DataFrame:
    """Keep files whose path matches the page layout, regardless of source."""
    return files.where(F.col("extract_date").isNotNull())


def filter_valid_page_paths(files: DataFrame) -> DataFrame:
    """Keep pages that belong to a known source and are at its expected path depth."""
    return filter_pages(files).where(
        page_paths.is_valid_page_location(F.col("source"), F.col("repo_name"))
    )


def read_table_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw zone files from the ``raw_pages`` table."""
    return with_path_keys(tables.read_files(spark, data_dir))


class RawZone:
    """A raw zone of page files, rooted at the parent of the ``org=`` folders.

    ``folders`` arguments are single-column DataFrames of distinct paths relative to the root, and
    restrict listing to those paths. Names are read verbatim from the folder names.

    Zone files are never deleted. Pages superseded by a rerun are moved to ``archive``, a folder
    on the same file system that defaults to ``<root>-superseded``.
    """

    def __init__(self, spark: SparkSession, root: str, archive: str | None = None):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        self.archive = filesystem.qualify_path(
            spark, archive or f"{self.root}-superseded"
        )

    def listing(self, folders: DataFrame | None = None) -> DataFrame:
        """List files without reading their bodies."""
        return with_path_keys(self._list(folders).drop("is_folder"))

    def files(self, folders: DataFrame | None = None) -> DataFrame:
        """List files and read their bodies."""
        return self.read(self._list(folders))

    def read(self, entries: DataFrame) -> DataFrame:
        """Read the file at each ``path`` without listing folders. Every path must exist."""
        contents = self._each(
            self._spread(entries), page_io.read_bodies, page_io.CONTENT_SCHEMA
        )
        return with_path_keys(
            contents.select("path", "written_at", F.col("body").cast("string"))
        )

    def stream(
        self, max_bytes_per_batch: int = tables.MAX_BYTES_PER_BATCH
    ) -> DataFrame:
        """Stream page files with Spark's file source, which reads each path once and skips zero-length files."""
        file_stream = (
            self.spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .options(
                recursiveFileLookup=True,
                pathGlobFilter="page=*.json",
                maxBytesPerTrigger=max_bytes_per_batch,
            )
            .load(self.root)
        )
        files = file_stream.select(
            F.substr("path", F.length(F.lit(f"{self.root}/")) + 1).alias("path"),
            F.col("modificationTime").alias("written_at"),
            F.col("content").cast("string").alias("body"),
        )
        return with_path_keys(files)

    def write(self, pages: DataFrame) -> DataFrame:
        """Write each ``body`` to its ``path`` and return the rows without the ``body`` column.

        All pages are staged before any is written. Page 1 of each folder is written first, because
        validation treats any page older than page 1 in the same folder as stale.
        """
        with self._in_waves(pages) as staged_pages:
            return self._write_waves(staged_pages)

    def replace(self, folders: DataFrame, pages: DataFrame) -> DataFrame:
        """Replace all pages in ``folders`` with ``pages``, writing them as in :meth:`write`.

        A rerun with fewer pages leaves stale pages behind. After the write, these are moved to a timestamped
        archive folder, along with any folder that contains only stale pages. Non-page files are left in place.
        """
        with ExitStack() as stack:
            staging_contexts = [
                self._in_waves(pages),
                staged(self.listing(folders), self.spark),
            ]
            staged_pages, existing_files = run_concurrently(
                self.spark, stack.enter_context, staging_contexts
            )
            written_pages = self._write_waves(staged_pages)
            if not existing_files.isEmpty():
                archive = f"{self.archive}/{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"
                stale_entries = self._spread(
                    _find_stale_entries(existing_files, written_pages)
                )
                self._run(
                    stale_entries, partial(page_io.archive_entries, archive=archive)
                )
        return written_pages

    def _in_waves(self, pages: DataFrame) -> AbstractContextManager[DataFrame]:
        write_phase = F.when(page_paths.is_first_page(F.col("path")), 1).otherwise(2)
        return staged(
            pages.withColumn("wave", write_phase), self.spark, partition_by=["wave"]
        )

    def _write_waves(self, pages: DataFrame) -> DataFrame:
        with temporary_setting(
            self.spark,
            "spark.sql.execution.arrow.maxBytesPerBatch",
            _BYTES_PER_WRITE_BATCH,
        ):
            for write_phase in (1, 2):
                self._run(
                    pages.where(F.col("wave") == write_phase).select("path", "body"),
                    page_io.write_bodies,
                )
        return materialize(pages.drop("body", "wave"), "written")

    def _run(self, entries: DataFrame, task_fn: Callable) -> None:
        self._each(entries, task_fn, page_io.WRITE_RESULT_SCHEMA).write.format(
            "noop"
        ).mode("append").save()

    def _list(self, folders: DataFrame | None) -> DataFrame:
        """List files recursively, repartitioning where the tree fans out: by organisation, date and repository."""
        if folders is None:
            entries = self.spark.range(1, numPartitions=1).select(
                F.lit("").alias("path")
            )
            fanout_levels = 3
        else:
            entries = self._spread(folders.toDF("path"))
            fanout_levels = 1
        entries = entries.withColumn("is_folder", F.lit(True))
        for _ in range(fanout_levels):
            entries = self._spread(
                self._each(
                    entries,
                    partial(page_io.list_entries, max_subfolders=_NARROW_FOLDER),
                )
            )
        return self._each(entries, page_io.list_entries)

    def _spread(self, entries: DataFrame) -> DataFrame:
        """Repartition by path with an explicit partition count, since the rows are small but each needs slow I/O."""
        return entries.repartition(get_parallelism(self.spark), "path")

    def _each(
        self,
        entries: DataFrame,
        task_fn: Callable,
        schema: pa.Schema = page_io.ENTRY_SCHEMA,
    ) -> DataFrame:
        return entries.mapInArrow(
            partial(task_fn, self.root), from_arrow_schema(schema)
        )


def _find_stale_entries(
    existing_files: DataFrame, written_pages: DataFrame
) -> DataFrame:
    """Return the paths to archive: repository folders with only stale pages, plus any other stale pages."""
    files = existing_files.join(
        written_pages.select("path", F.lit(True).alias("is_current")), "path", "full"
    ).select(
        "path",
        F.substring_index("path", "/", page_paths.REPO_FOLDER_DEPTH).alias("folder"),
        (F.isnotnull("extract_date") & F.isnull("is_current")).alias("is_leftover"),
    )
    folders = files.groupBy("folder").agg(
        F.bool_and("is_leftover").alias("is_abandoned")
    )
    stale_pages = join_skewed(files.where("is_leftover"), folders, ["folder"])
    stale_path = F.when(F.col("is_abandoned"), F.col("folder")).otherwise(F.col("path"))
    return stale_pages.select(stale_path.alias("path")).distinct()
