"""Tests for reading, validating and compacting a raw zone stored as a directory or a table."""

import json
import os
from datetime import date
from decimal import Decimal

import pytest

from forgelens.catalog import read_module_sql
from forgelens.plans.zone import inventory, records, repair
from forgelens.sources.raw_zone import RawZone, read_table_files
from tests.compare import sort_rows, collect_sorted_rows, run_sql
from tests.records import (
    EXTRACT_DATE,
    ORG,
    file,
    read_files_recursively,
    make_input_df,
    page,
    read_rows,
)

NEXT_EXTRACT_DATE = date(2026, 3, 17)


def make_raw_zone(spark, root, files: list[dict]) -> RawZone:
    for entry in files:
        target = root / entry["path"]
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(entry["body"].encode())
        os.utime(target, (entry["written_at"].timestamp(),) * 2)
    return RawZone(spark, str(root))


@pytest.fixture(scope="module")
def zone(spark, tmp_path_factory) -> RawZone:
    files = [
        page("repos", [{"id": 1}, {"id": 2}]),
        page("commits", [{"sha": "a"}, {"sha": "b"}], repo="007"),
        page("contributors", [{"type": "User"}, {"type": "Anonymous"}], repo="007"),
        page("repos", [], day=NEXT_EXTRACT_DATE),
        page("repos", [], day="latest"),
        page("repos", [], org="Zeta", day=date(2026, 4, 1)),
    ]
    return make_raw_zone(spark, tmp_path_factory.mktemp("zone"), files)


def test_directory_and_table_sources_return_same_rows(spark, odd_dir, tmp_path):
    raw_zone = make_raw_zone(spark, tmp_path, read_rows(odd_dir, "raw_pages"))
    assert collect_sorted_rows(raw_zone.files()) == collect_sorted_rows(
        read_table_files(spark, odd_dir)
    )


def test_partition_values_are_not_url_decoded(spark, tmp_path):
    raw_zone = make_raw_zone(
        spark, tmp_path, [page("commits", [{}], org="100%25", repo="a%2Fb")]
    )
    assert collect_sorted_rows(
        inventory.page_manifest(raw_zone.files()), "org", "repo_name"
    ) == [("100%25", "a%2Fb")]
    assert collect_sorted_rows(
        inventory.summarize_snapshot(raw_zone), "repo_name", "item_count"
    ) == [(None, 0), ("a%2Fb", 1)]


def test_defaults_to_latest_snapshot_of_last_org_in_sort_order(zone):
    assert collect_sorted_rows(inventory.summarize_snapshot(zone)) == [
        (ORG, NEXT_EXTRACT_DATE, "repos", None, 0, None, 0)
    ]


def test_explicit_date_or_org_overrides_default(zone):
    summary_df = inventory.sort_summary(
        inventory.summarize_snapshot(zone, ORG, EXTRACT_DATE)
    )
    assert [tuple(row)[2:6] for row in summary_df.collect()] == [
        ("repos", None, 2, None),
        ("commits", "007", 2, None),
        ("contributors", "007", 2, 1),
    ]
    assert inventory.resolve_snapshot(zone.listing(), "Zeta") == (
        "Zeta",
        date(2026, 4, 1),
    )


@pytest.mark.parametrize(
    "org, day, message",
    [("nobody", None, "'nobody'"), (ORG, date(2026, 4, 1), "2026-04-01")],
)
def test_error_message_identifies_unknown_snapshot(zone, org, day, message):
    with pytest.raises(FileNotFoundError, match=message):
        inventory.summarize_snapshot(zone, org, day)


def test_missing_zone_raises_snapshot_not_found(spark, tmp_path):
    with pytest.raises(inventory.SnapshotNotFoundError, match="no pages"):
        inventory.summarize_snapshot(RawZone(spark, str(tmp_path / "absent")))


def test_validation_quarantines_copies_and_releases_repaired_files(
    spark, tmp_path, warehouse
):
    root = tmp_path / "zone"
    valid_files = [page("repos", [{"id": 1}]), page("commits", [], repo="core")]
    invalid_files = {
        "stray": file(".hidden", "x"),
        "unknown_source": page("issues", []),
        "misplaced": page("commits", []),
        "broken": page("repos", "", 2),
        "stale": page("repos", [], 3, minute=29),
    }
    zone = make_raw_zone(spark, root, [*valid_files, *invalid_files.values()])
    original_files = read_files_recursively(root)

    statuses_df = repair.validate_zone(zone.files(), warehouse)
    quarantine = repair.quarantine_table(spark, warehouse)
    assert collect_sorted_rows(statuses_df.filter("NOT quarantined"), "status") == [
        ("empty",),
        ("ok",),
    ]
    assert collect_sorted_rows(quarantine.read()) == sorted(
        (entry["path"], status, entry["body"])
        for status, entry in invalid_files.items()
    )
    assert read_files_recursively(root) == original_files

    repair.validate_zone(
        make_raw_zone(spark, root, [page("repos", [{"id": 2}], 2)]).files(), warehouse
    )
    assert {
        status for (status,) in collect_sorted_rows(quarantine.read(), "status")
    } == set(invalid_files) - {"broken"}


def test_compaction_preserves_all_records_and_fields(spark, data_dir):
    _, landed_rows = run_sql(data_dir, read_module_sql(records, "landed_records"))
    expected = [
        (*lineage, json.loads(record), len(json.loads(record)))
        for *lineage, record in sort_rows(landed_rows)
    ]

    compacted_rows = collect_sorted_rows(
        records.query_compact_raw_zone(spark, data_dir)
    )
    assert [
        (*lineage, json.loads(record), field_count)
        for *lineage, record, field_count in compacted_rows
    ] == expected


def test_compaction_preserves_numeric_precision(spark, warehouse):
    body = r'[{"fine": 0.12345678901234567890123, "s": "a \" 1.5 \\"}, {"huge": [1e400, -0.0, 12], "2.5": 1E-400}]'
    # All pages after the first are intentionally malformed.
    files = [
        page("repos", text, page_number)
        for page_number, text in enumerate(
            [body, "[{1.5: 1}]", '[{"a": 01.5}]', '[{"a": 1.}]']
        )
    ]
    compacted_rows = collect_sorted_rows(
        records.compact_zone(make_input_df(spark, "raw_pages", files), warehouse),
        "page_position",
        "record",
    )
    assert [
        json.loads(text, parse_float=Decimal) for _, text in compacted_rows
    ] == json.loads(body, parse_float=Decimal)


def test_failed_row_count_check_preserves_existing_records(
    spark, warehouse, monkeypatch
):
    def compact(repo_id: int) -> list[tuple]:
        files_df = make_input_df(spark, "raw_pages", [page("repos", [{"id": repo_id}])])
        return collect_sorted_rows(records.compact_zone(files_df, warehouse), "record")

    initial_rows = compact(1)
    check_counts = records.check_written_counts
    with monkeypatch.context() as patch, pytest.raises(records.CompactionError):
        patch.setattr(
            records,
            "check_written_counts",
            lambda pages_df, written_df: check_counts(pages_df, written_df.limit(0)),
        )
        compact(2)
    assert (
        collect_sorted_rows(records.record_table(spark, warehouse).read(), "record")
        == initial_rows
    )
    assert compact(2) == [('{"id":2}',)]


def test_incremental_compaction_writes_only_changed_pages(spark, warehouse):
    def compact(*files: dict) -> list[tuple]:
        return collect_sorted_rows(
            records.compact_zone(
                make_input_df(spark, "raw_pages", list(files)), warehouse
            ),
            "record",
        )

    def list_data_files() -> list[str]:
        return [path for path in table.read().inputFiles() if "/_cleared/" not in path]

    def count_rows_on_disk() -> int:
        return sum(spark.read.parquet(path).count() for path in list_data_files())

    table = records.record_table(spark, warehouse)
    unchanged_page, changed_page, deleted_page = (
        page("repos", [{"id": i}], i) for i in (1, 2, 3)
    )
    other_snapshot_page = page("repos", [{"id": 4}], day=NEXT_EXTRACT_DATE)

    initial_rows = compact(
        unchanged_page, changed_page, deleted_page, other_snapshot_page
    )
    assert (
        compact(unchanged_page, changed_page, deleted_page) == initial_rows
        and count_rows_on_disk() == 4
    )
    assert all(
        "/source=repos/extract_date=2026-03-1" in path for path in list_data_files()
    )
    assert compact(unchanged_page, page("repos", [{"id": 5}], 2)) == [
        ('{"id":1}',),
        ('{"id":4}',),
        ('{"id":5}',),
    ]
    assert count_rows_on_disk() == 5


def test_profiling_counts_duplicate_field_path_once_per_record(spark):
    files_df = make_input_df(
        spark, "raw_pages", [page("repos", [{"a.b": 1, "a": {"b": 2}}, {"a": None}])]
    )
    assert collect_sorted_rows(
        records.profile_fields(files_df),
        "field",
        "json_type",
        "record_count",
        "record_share",
    ) == [
        ("a", "null", 1, 0.5),
        ("a", "object", 1, 0.5),
        ("a.b", "number", 1, 0.5),
    ]


def test_compaction_detects_missing_record(spark):
    pages_df = spark.createDataFrame(
        [("p", ["{}", "{}"])], "path string, records array<string>"
    )
    with pytest.raises(records.CompactionError, match="off by -1"):
        records.check_written_counts(pages_df, pages_df.select("path"))
