"""Executor-side functions that list, read, write or archive one partition of raw zone files.

Each function takes the zone root and the Arrow batches from ``mapInArrow``. Paths are relative to
the root.
"""

import math
import posixpath
import re
from collections.abc import Iterable, Iterator
from itertools import batched
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

Batches = Iterable[pa.RecordBatch]

ENTRY_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("is_folder", pa.bool_()),
        ("written_at", pa.timestamp("us", "UTC")),
    ]
)
CONTENT_SCHEMA = ENTRY_SCHEMA.append(pa.field("body", pa.binary()))
WRITE_RESULT_SCHEMA = pa.schema([("path", pa.string())])

_HIERARCHICAL_FILESYSTEMS = ("local", "hdfs")
_ENTRIES_PER_BATCH = 10_000
_BODIES_PER_BATCH = 64


def open_root(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style root URI to a PyArrow file system and base path."""
    if root.startswith("file:"):
        return fs.LocalFileSystem(), root.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", root))


def list_entries(
    root: str, batches: Batches, max_subfolders: float = math.inf
) -> Batches:
    """Recursively expand folder entries into files. File entries pass through; missing folders yield nothing.

    If a folder has more than ``max_subfolders`` subfolders, they are returned unexpanded so that
    they can be redistributed across tasks.
    """
    filesystem, base_path = open_root(root)

    def walk_folder(folder: str) -> Iterator[dict]:
        children = filesystem.get_file_info(
            fs.FileSelector(posixpath.join(base_path, folder), allow_not_found=True)
        )
        should_recurse = (
            sum(info.type == fs.FileType.Directory for info in children)
            <= max_subfolders
        )
        for info in children:
            path = posixpath.join(folder, info.base_name)
            is_folder = info.type == fs.FileType.Directory
            if is_folder and should_recurse:
                yield from walk_folder(path)
            else:
                yield {"path": path, "is_folder": is_folder, "written_at": info.mtime}

    def iter_entries() -> Iterator[dict]:
        for entry in _iter_rows(batches):
            yield from walk_folder(entry["path"]) if entry["is_folder"] else [entry]

    return _iter_batches(iter_entries(), ENTRY_SCHEMA, _ENTRIES_PER_BATCH)


def read_bodies(root: str, batches: Batches) -> Batches:
    """Read each file and add its bytes to the entry as ``body``."""
    filesystem, base_path = open_root(root)

    def read_file(entry: dict) -> dict:
        with filesystem.open_input_stream(
            posixpath.join(base_path, entry["path"]), compression=None
        ) as stream:
            return {**entry, "body": stream.read()}

    return _iter_batches(
        map(read_file, _iter_rows(batches)), CONTENT_SCHEMA, _BODIES_PER_BATCH
    )


def write_bodies(root: str, batches: Batches) -> Batches:
    """Write each ``body`` to its ``path`` and return the paths.

    Each file is written to a temporary path and then renamed, so task failures and retries are safe.
    Bytes are written directly from the Arrow buffer because a Python string can use four times the memory.
    """
    filesystem, base_path = open_root(root)

    def write_file(path: str, body: pa.Buffer) -> dict:
        if posixpath.isabs(path) or ".." in path.split("/"):
            raise ValueError(f"{path!r} leads out of the raw zone")
        target = posixpath.join(base_path, path)
        temp_path = f"{target}.{uuid4().hex}.tmp"
        filesystem.create_dir(posixpath.dirname(target))
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            stream.write(body)
        filesystem.move(temp_path, target)
        return {"path": path}

    files = (
        file
        for batch in batches
        for file in zip(batch["path"], batch["body"], strict=True)
    )
    return _iter_batches(
        (write_file(path.as_py(), body.as_buffer()) for path, body in files),
        WRITE_RESULT_SCHEMA,
        _ENTRIES_PER_BATCH,
    )


def archive_entries(root: str, batches: Batches, archive: str) -> Batches:
    """Move each file or folder to the same relative path under ``archive``, skipping any already moved."""
    filesystem, base_path = open_root(root)
    _, archive_base_path = open_root(archive)

    def move_to_archive(path: str) -> dict:
        source = posixpath.join(base_path, path)
        target = posixpath.join(archive_base_path, path)
        file_type = filesystem.get_file_info(source).type
        if (
            file_type == fs.FileType.Directory
            and filesystem.type_name not in _HIERARCHICAL_FILESYSTEMS
        ):
            for info in filesystem.get_file_info(fs.FileSelector(source)):
                move_to_archive(posixpath.join(path, info.base_name))
        elif file_type != fs.FileType.NotFound:
            filesystem.create_dir(posixpath.dirname(target))
            filesystem.move(source, target)
        return {"path": path}

    return _iter_batches(
        (move_to_archive(entry["path"]) for entry in _iter_rows(batches)),
        WRITE_RESULT_SCHEMA,
        _ENTRIES_PER_BATCH,
    )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _iter_batches(rows: Iterable[dict], schema: pa.Schema, batch_size: int) -> Batches:
    for chunk in batched(rows, batch_size):
        yield pa.RecordBatch.from_pylist(list(chunk), schema)
