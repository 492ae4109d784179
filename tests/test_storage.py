"""Tests for stored tables and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forgelens.sources import scratch, stored_table
from forgelens.sources.stored_table import StoredTable
from tests.compare import collect_sorted_rows

SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, warehouse) -> StoredTable:
    return StoredTable(spark, warehouse, ["key"], SCHEMA)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA).coalesce(1)


def test_new_table_reads_as_empty_only_with_schema(spark, table):
    assert collect_sorted_rows(table.read()) == []
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, table.path, ["key"]).read()


def test_replace_overwrites_only_matching_keys(spark, table, rows):
    table.replace(rows(("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5)))
    written_df = table.replace(
        rows(("a", 6), (None, 7)), clear=rows(("c", 0), ("a", 0))
    )

    assert collect_sorted_rows(written_df) == [(None, 7), ("a", 6)]
    assert collect_sorted_rows(StoredTable(spark, table.path, ["key"]).read()) == [
        (None, 7),
        ("a", 6),
        ("b", 3),
    ]


@pytest.mark.parametrize("bucketed", [False, True])
@pytest.mark.parametrize("wanted", [["a", "absent"], ["a", None], []])
def test_lookup_returns_same_rows_with_or_without_bucketing(
    spark, warehouse, rows, bucketed, wanted
):
    table = StoredTable(spark, warehouse, ["key"], SCHEMA, bucketed=bucketed)
    table.replace(rows(("a", 1), ("b", 2), (None, 3)))
    table.replace(rows(("a", 4), ("b", 5)))

    result_df = table.lookup(rows(*((key, 0) for key in wanted)))
    assert collect_sorted_rows(result_df) == [
        row for row in [(None, 3), ("a", 4)] if row[0] in wanted
    ]


def test_single_key_lookup_prunes_other_buckets(spark, warehouse, rows):
    table = StoredTable(spark, warehouse, ["key"], SCHEMA, bucketed=True)
    for value in (1, 2):
        table.replace(rows(*((f"org{i}", value) for i in range(100))))
    files = list(Path(warehouse).rglob("*.parquet"))
    other_bucket_files = [
        file
        for file in files
        if "org7" not in pq.ParquetFile(file).read()["key"].to_pylist()
    ]
    for file in other_bucket_files:
        # Corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"unreadable")

    assert len(files) > 50 and len(other_bucket_files) == len(files) - 2
    assert collect_sorted_rows(table.lookup(rows(("org7", 0)))) == [("org7", 2)]


def test_retire_superseded_hides_stale_rows_from_parquet_readers(spark, table, rows):
    table.replace(rows(("untouched", 0)))
    unchanged_files = table.read().inputFiles()
    table.replace(rows(("a", 1), ("b", 2), ("c", 3)))
    table.replace(rows(("a", 4)), clear=rows(("c", 0)))
    table.retire_superseded()

    expected = [("a", 4), ("b", 2), ("untouched", 0)]
    assert (
        collect_sorted_rows(spark.read.parquet(table.path), "key", "value")
        == collect_sorted_rows(table.read())
        == expected
    )
    assert set(unchanged_files) < set(table.read().inputFiles())
    assert (
        sum(
            pq.ParquetFile(file).metadata.num_rows
            for file in Path(table.path).glob("_retired/*/*.parquet")
        )
        == 3
    )


def test_failed_load_preserves_existing_rows(table, rows):
    table.replace(rows(("a", 1)))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            rows(("a", 2)).withColumn("value", F.raise_error("stopped").cast("int"))
        )
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_load_without_commit_marker_is_ignored(table, rows, monkeypatch):
    table.replace(rows(("a", 1)))
    with monkeypatch.context() as patch:
        patch.setattr(stored_table.filesystem, "create_marker", lambda *_: None)
        table.replace(rows(("a", 2), ("b", 2)))
    table.replace(rows(("c", 3)))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("c", 3)]


def test_replace_once_skips_replayed_batch_and_rejects_other_checkpoint(table, rows):
    for value, batch_id in ((0, 0), (1, 1), (99, 1)):
        table.replace_once(rows(("a", value)), batch_id)

    assert collect_sorted_rows(table.read()) == [("a", 1)]
    assert collect_sorted_rows(table.read(before=1)) == [("a", 0)]
    with pytest.raises(ValueError, match="another checkpoint"):
        table.replace_once(rows(("a", 5)), 0)


def test_loads_are_compacted_at_live_load_limit(table, rows, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_LIVE_LOADS", 3)
    for i in range(4):
        table.replace(
            rows(("same", i), (f"k{i}", i)), clear=rows(("k0", 0)) if i else None
        )

    assert collect_sorted_rows(table.read()) == [
        ("k1", 1),
        ("k2", 2),
        ("k3", 3),
        ("same", 3),
    ]
    assert len({Path(file).parent.name for file in table.read().inputFiles()}) == 2


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    materialized_df = scratch.materialize(rows(("a", 1)), "test")
    assert collect_sorted_rows(materialized_df) == [("a", 1)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_staged_files_are_deleted_on_context_exit(spark, rows):
    with scratch.staged(rows(("a", 1)), spark) as staged_df:
        file = Path(staged_df.inputFiles()[0].removeprefix("file:"))
        assert file.exists()
    assert (
        not file.parent.exists()
        and Path(spark.conf.get("spark.checkpoint.dir")).exists()
    )


def test_scratch_tables_retain_only_latest_version(rows):
    with scratch.ScratchTables() as tables:
        first_df = tables.store("state", rows(("a", 1)))
        second_df = tables.store(
            "state", first_df.withColumn("value", F.col("value") + 1)
        )
        first_file, second_file = (
            Path(df.inputFiles()[0].removeprefix("file:"))
            for df in (first_df, second_df)
        )
        assert collect_sorted_rows(second_df) == [("a", 2)] and not first_file.exists()
    assert not second_file.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )
