"""Tests that streaming matches batch results with out-of-order records, multiple micro-batches and crash recovery."""

from pathlib import Path

import pytest

from forgelens.catalog import all_queries, get_equivalent_sql
from forgelens.sources import filesystem
from forgelens.sources.raw_zone import RawZone
from forgelens.sources.tables import stream_table
from forgelens.streaming import feeds, monitor, repositories, sessions, trends
from forgelens.streaming.runner import await_all
from tests.compare import assert_matches_sql, collect_sorted_rows, select
from tests.odd_tables import generate_edge_case_tables
from tests.records import append_rows, commit, make_input_df, page, repository

STREAMING_QUERIES = {
    name: query for name, query in all_queries().items() if name.startswith("stream_")
}
TABLES = generate_edge_case_tables(seed=1)


def append_input_batch(data_dir: Path, batch_index: int) -> str:
    return append_rows(
        data_dir, **{name: rows[batch_index::2] for name, rows in TABLES.items()}
    )


def drop_last_checkpoint_commit(warehouse: str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing and committing a batch."""
    for commit_log_dir in Path(warehouse).glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(entry.name)
            for entry in commit_log_dir.iterdir()
            if entry.name.isdigit()
        )
        (commit_log_dir / str(last_batch_id)).unlink()
        (commit_log_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "name",
    [name for name, query in STREAMING_QUERIES.items() if get_equivalent_sql(query)],
)
def test_stream_resumes_and_replays_batch_idempotently(
    spark, tmp_path, warehouse, name
):
    query = STREAMING_QUERIES[name]
    for batch_index in (0, 1):
        data_dir = append_input_batch(tmp_path, batch_index)
        query(spark, data_dir, warehouse)
    drop_last_checkpoint_commit(warehouse)
    assert_matches_sql(
        query(spark, data_dir, warehouse), data_dir, get_equivalent_sql(query)
    )


def test_each_commit_is_emitted_exactly_once_when_first_seen(
    spark, tmp_path, warehouse
):
    statement = "SELECT org, repo_name, sha, extract_date, author_login, commit_timestamp FROM commit_records"
    emitted_rows = []
    for batch_index in (0, 1):
        data_dir = append_input_batch(tmp_path, batch_index)
        previous_rows, emitted_rows = emitted_rows, collect_sorted_rows(
            feeds.query_stream_new_commits(spark, data_dir, warehouse)
        )
        drop_last_checkpoint_commit(warehouse)

        records = select(data_dir, statement)
        assert [row[:3] for row in emitted_rows] == sorted(
            {record[:3] for record in records}
        )
        assert set(previous_rows) <= set(emitted_rows) <= set(records)


def test_ingests_page_files_and_quarantines_malformed_pages(spark, tmp_path, warehouse):
    zone = RawZone(spark, str(tmp_path / "raw zone"))
    # The second page is intentionally truncated.
    bodies = [
        [commit("a"), {"author": {}}],
        '[{"sha": "lost"}',
        [commit("a"), commit("b")],
    ]
    pages = [
        page("commits", body, page_number, repo="007")
        for page_number, body in enumerate(bodies, 1)
    ]
    for batch in (pages[:2], pages[2:]):
        zone.write(make_input_df(spark, "raw_pages", batch).select("path", "body"))
        await_all(*feeds.start_page_ingest(zone.stream(), warehouse))

    ingested_df = feeds.read_feed(spark, warehouse, feeds.INGESTED_COMMITS)
    assert collect_sorted_rows(ingested_df, "repo_name", "sha") == [
        ("007", "a"),
        ("007", "b"),
    ]
    rejected_df = feeds.read_feed(spark, warehouse, feeds.REJECTED_PAGES)
    assert collect_sorted_rows(rejected_df, "path", "body") == [
        (pages[1]["path"], pages[1]["body"])
    ]


def test_late_commit_merges_two_sessions_in_running_stream(spark, tmp_path, warehouse):
    def make_commit_at(hour: int) -> dict:
        return commit(f"at-{hour}", at=f"2026-03-10T{hour}:00:00Z")

    table = sessions.session_table(spark, warehouse)
    stream_df = stream_table(
        spark,
        append_rows(tmp_path, raw_commits=[make_commit_at(10), make_commit_at(12)]),
        "raw_commits",
    )
    query = sessions.start_author_sessions(
        stream_df, warehouse, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(table.read(), "commit_count") == [(1,), (1,)]
        append_rows(tmp_path, raw_commits=[make_commit_at(11), make_commit_at(12)])
        query.processAllAvailable()
        assert collect_sorted_rows(table.read(), "commit_count") == [(3,)]
    finally:
        query.stop()


def test_late_commit_rewrites_only_adjacent_sessions(spark, tmp_path, warehouse):
    def process_batch(*times: str) -> list[tuple]:
        new_commits = [commit(time, at=f"2026-03-10T{time}:00Z") for time in times]
        sessions_df = sessions.query_stream_author_sessions(
            spark, append_rows(tmp_path, raw_commits=new_commits), warehouse
        )
        return [
            (start.hour, count)
            for start, count in collect_sorted_rows(
                sessions_df, "session_start", "commit_count"
            )
        ]

    assert process_batch("01:00", "10:30", "11:20", "12:10", "13:00", "20:00") == [
        (1, 1),
        (10, 4),
        (20, 1),
    ]
    assert process_batch("09:30") == [(1, 1), (9, 5), (20, 1)]
    latest_load_dir = max(
        Path(sessions.session_table(spark, warehouse).path).glob("_load=*")
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(latest_load_dir)), "commit_count"
    ) == [(5,)]


def test_commit_is_enriched_when_repository_arrives_late(spark, tmp_path, warehouse):
    def process_batch(**rows_by_table) -> list[tuple]:
        enriched_df = repositories.query_stream_commit_enrichment(
            spark, append_rows(tmp_path, **rows_by_table), warehouse
        )
        return collect_sorted_rows(enriched_df, "sha", "repo_id", "language")

    assert process_batch(raw_commits=[commit("a")]) == [("a", None, None)]
    assert process_batch(raw_repos=[repository(7, "core", language="C")]) == [
        ("a", 7, "C")
    ]


def test_counts_and_alerts_recover_from_failure_between_table_writes(
    spark, tmp_path, warehouse, monkeypatch
):
    monitor.query_stream_quality_monitor(
        spark, append_rows(tmp_path, raw_commits=[commit("a", at=None)]), warehouse
    )
    second_batch = [
        commit("a", at=None),
        commit("b", at=""),
        commit("c", at=None, repo="docs"),
    ]
    data_dir = append_rows(tmp_path, raw_commits=second_batch)

    create_marker = filesystem.create_marker

    def fail_on_counts_marker(session, path):
        if "tallies" in path:
            raise InterruptedError("stopped")
        create_marker(session, path)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(filesystem, "create_marker", fail_on_counts_marker)
        monitor.query_stream_quality_monitor(spark, data_dir, warehouse)
    counts_df = monitor.query_stream_quality_monitor(spark, data_dir, warehouse)

    assert [row[2:] for row in collect_sorted_rows(counts_df)] == [
        ("core", 3, 2, 1, 2, 0, True),
        ("docs", 1, 1, 0, 1, 0, True),
    ]
    assert collect_sorted_rows(
        monitor.alert_table(spark, warehouse).read(), "repo_name", "batch_id"
    ) == [("core", 0), ("docs", 1)]


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, small_dir, warehouse
):
    original_conf = dict(spark.conf.getAll)
    query = trends.start_weekly_trends(
        stream_table(spark, small_dir, "raw_commits"), warehouse
    )
    await_all(query)

    assert any(
        metric.startswith("rocksdb")
        for metric in query.lastProgress.stateOperators[0].customMetrics
    )
    assert dict(spark.conf.getAll) == original_conf
