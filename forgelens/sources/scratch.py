"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import threading
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from forgelens.session import is_local
from forgelens.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_folders: dict[tuple[str, str], str] = {}
_scratch_folders_lock = threading.Lock()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that all executors can access for the lifetime of the application."""
    return f"{_get_or_create_scratch_folder(spark)}/{label}-{uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once by writing them to Parquet in the shared folder and reading them back.

    This truncates the lineage, survives executor loss, and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(
    rows: DataFrame, reader: SparkSession, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but read back through the ``reader`` session and delete the files on exit."""
    with filesystem.temporary_folder(
        reader, _get_or_create_scratch_folder(reader)
    ) as folder:
        rows.write.partitionBy(*partition_by).parquet(f"{folder}/rows")
        yield reader.read.schema(rows.schema).parquet(f"{folder}/rows")


class ScratchTables(ExitStack):
    """A job's temporary tables. Storing a table deletes its previous version, and all are deleted on exit."""

    def __init__(self) -> None:
        super().__init__()
        self._latest: dict[str, ExitStack] = {}

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`. ``rows`` may depend on the previous version, which must not be read afterwards."""
        if name not in self._latest:
            self._latest[name] = self.enter_context(ExitStack())
        with self._latest[name].pop_all():
            return self._latest[name].enter_context(staged(rows, rows.sparkSession))


def _get_or_create_scratch_folder(spark: SparkSession) -> str:
    shared_folder = _get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_folder)
    with _scratch_folders_lock:
        if cache_key not in _scratch_folders:
            _scratch_folders[cache_key] = filesystem.create_app_temp_folder(
                spark, shared_folder
            )
        return _scratch_folders[cache_key]


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if is_local(spark):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
    )
