"""Tests that a task's memory usage is independent of the number of pages it writes."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from forgelens.sources import page_io
from forgelens.sources.raw_zone import RawZone
from tests.records import read_files_recursively

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Synthetic page body. A single non-BMP character forces Python to use four bytes for every character.
LARGE_BODY = f'["🎉{"x" * 50_000}"]'


def test_writes_page_batch_without_copying(tmp_path):
    files = {
        "empty.json": "",
        **{f"page={i}.json": f"{LARGE_BODY}{' ' * i}" for i in range(200)},
    }
    batch = pa.record_batch({"path": list(files), "body": list(files.values())})

    tracemalloc.start()
    try:
        result_batches = list(
            page_io.write_bodies(
                f"file:{tmp_path}", [batch.slice(0, 7), batch.slice(7)]
            )
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < batch.nbytes / 10
    assert (
        pa.Table.from_batches(result_batches)["path"].to_pylist() == list(files)
        and read_files_recursively(tmp_path) == files
    )


def test_task_receives_pages_in_small_arrow_batches(spark, tmp_path, monkeypatch):
    original_write_bodies = page_io.write_bodies
    small_batch_row_count = spark.sparkContext.accumulator(0)

    def count_and_write_bodies(root, batches):
        for batch in batches:
            small_batch_row_count.add(batch.num_rows if batch.nbytes < 4 * 2**20 else 0)
            yield from original_write_bodies(root, [batch])

    monkeypatch.setattr(page_io, "write_bodies", count_and_write_bodies)
    path_col = F.format_string("page=%03d.json", "id").alias("path")
    RawZone(spark, str(tmp_path)).write(
        spark.range(1, 301, numPartitions=1).select(
            path_col, F.lit(LARGE_BODY).alias("body")
        )
    )
    assert (
        small_batch_row_count.value == 300
        and list(read_files_recursively(tmp_path).values()) == [LARGE_BODY] * 300
    )
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None


def test_failed_write_restores_session_batch_size(spark, tmp_path, configure):
    configure({MAX_BATCH_BYTES_KEY: "32m"})
    with pytest.raises(PythonException, match="leads out of the raw zone"):
        RawZone(spark, str(tmp_path)).write(
            spark.createDataFrame([("../page=001.json", "[]")], ["path", "body"])
        )
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "32m"
