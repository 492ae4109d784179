"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and authority so it resolves the same way on every node."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.isFile(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within the same file system."""
    filesystem, destination = _resolve_hadoop_path(spark, target)
    if not (
        filesystem.mkdirs(destination.getParent())
        and filesystem.rename(_resolve_hadoop_path(spark, source)[1], destination)
    ):
        raise OSError(f"Cannot move {source} to {target}")


def create_app_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary folder under ``parent`` that is deleted recursively when the application exits."""
    filesystem, hadoop_path = _make_folder(spark, parent)
    filesystem.deleteOnExit(hadoop_path)
    return hadoop_path.toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder under ``parent`` that is deleted recursively when the ``with`` block exits."""
    filesystem, hadoop_path = _make_folder(spark, parent)
    try:
        yield hadoop_path.toString()
    finally:
        filesystem.delete(hadoop_path, True)


def _make_folder(spark: SparkSession, parent: str):
    filesystem, hadoop_path = _resolve_hadoop_path(
        spark, f"{parent}/forgelens-{uuid4().hex}"
    )
    if not filesystem.mkdirs(hadoop_path):
        raise OSError(f"Cannot make a folder in {parent}")
    return filesystem, hadoop_path


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
