"""Tests that only validated snapshots are promoted and visible to plain Parquet readers."""

from datetime import date

import pytest

from forgelens.plans.layers.promotion import PREVIEW_TABLE, promote_snapshots
from forgelens.sources import filesystem
from tests.compare import collect_sorted_rows
from tests.records import DEFAULT_TIMESTAMP, commit, make_input_df, page, repository


def snapshot(day: int, at: str | None = DEFAULT_TIMESTAMP) -> list[dict]:
    date_kwargs = {"day": date(2026, 3, day)}
    return [
        page("repos", [repository(1, "core", stargazers_count=day)], **date_kwargs),
        page("commits", [commit(f"sha{day}", at=at)], repo="core", **date_kwargs),
        page("contributors", [{"login": "ann"}], repo="core", **date_kwargs),
    ]


def test_promotion_resumes_after_interruption_and_skips_older_or_invalid_snapshots(
    spark, warehouse, monkeypatch
):
    def promote(*files: dict) -> list[tuple]:
        report_df = promote_snapshots(
            make_input_df(spark, "raw_pages", list(files)), warehouse
        )
        return [
            (day.day, *flags)
            for day, *flags in collect_sorted_rows(
                report_df, "extract_date", "passed", "is_current"
            )
        ]

    def read_live_parquet(table_name: str, column: str) -> list[tuple]:
        return collect_sorted_rows(
            spark.read.parquet(f"{warehouse}/live/{table_name}"), column
        )

    create_marker = filesystem.create_marker

    def fail_on_commits_marker(session, path):
        if "/live/commits/" in path:
            raise InterruptedError("stopped")
        create_marker(session, path)

    assert promote(*snapshot(11)) == [(11, True, True)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "create_marker", fail_on_commits_marker)
        promote(*snapshot(12))
    promote(*snapshot(12))
    results = promote(*snapshot(10), *snapshot(13, at=None))

    assert results == [
        (10, True, False),
        (11, True, False),
        (12, True, True),
        (13, False, False),
    ]
    assert read_live_parquet("commits", "sha") == [("sha12",)]
    assert (
        read_live_parquet("repositories", "stargazers_count")
        == read_live_parquet(PREVIEW_TABLE, "stargazers_count")
        == [(12,)]
    )
    assert read_live_parquet("contributor_concentration", "extract_date") == [
        (date(2026, 3, 12),)
    ]
