"""Tests for the files that extraction writes to the raw zone, read back with plain Python."""

import json
from datetime import UTC, date, datetime
from functools import partial

import pytest

from forgelens.plans.extraction import end_to_end, landing, pages
from forgelens.plans.extraction.coverage import coverage_gaps
from forgelens.plans.extraction.pages import snapshot_pages
from forgelens.plans.extraction.runs import create_single_run
from forgelens.plans.zone.repair import compute_file_statuses
from forgelens.sources.raw_zone import RawZone
from forgelens.streaming import feeds
from forgelens.streaming.runner import await_all
from tests.compare import collect_sorted_rows
from tests.records import (
    EXTRACT_DATE,
    ORG,
    commit,
    contributor,
    read_files_recursively,
    make_input_df,
    repository,
    run,
    make_sha,
)

SNAPSHOT_PARTITION = f"org={ORG}/extract_date={EXTRACT_DATE}"
COMMITS_PARTITION = f"{SNAPSHOT_PARTITION}/source=commits"


@pytest.fixture
def root(tmp_path):
    return tmp_path / "raw zone"


@pytest.fixture
def zone(spark, root) -> RawZone:
    return RawZone(spark, str(root))


@pytest.fixture(scope="module")
def pages_of(spark):
    source_records = {
        "repos": [
            repository(1, "core", stargazers_count=40),
            repository(2, "attic", archived=True),
        ],
        "commits": [
            commit("a", message='Two\r\n"lines" \U0001f980'),
            commit("b", None),
            commit("c", repo="docs"),
        ],
        "contributors": [contributor(5, name="Kim"), contributor(2, "ann", 12)],
    }
    source_dfs = {
        source: make_input_df(spark, f"raw_{source}", rows)
        for source, rows in source_records.items()
    }
    return partial(snapshot_pages, offered=source_dfs)


@pytest.fixture(scope="module")
def busy_commits(spark):
    """Return three pages of commits for one repository (only one commit is recent) and one page for another."""
    older_commits = [commit(make_sha(i), at="2026-02-20T00:00:00Z") for i in range(210)]
    return make_input_df(
        spark,
        "raw_commits",
        [
            *older_commits,
            commit("new"),
            commit("d", repo="docs"),
            commit("o", org="other"),
        ],
    )


def test_land_snapshot_writes_unmodified_records_to_partitioned_pages(
    spark, zone, root, pages_of
):
    summary_df = landing.land_snapshot(
        zone, create_single_run(spark, ORG, EXTRACT_DATE, ["core", "quiet"]), pages_of
    )

    records_by_path = {
        path: json.loads(text) for path, text in read_files_recursively(root).items()
    }
    assert set(records_by_path) == {
        f"{SNAPSHOT_PARTITION}/source=repos/page=001.json",
        *(
            f"{COMMITS_PARTITION}/repo={repo}/page=001.json"
            for repo in ("core", "quiet")
        ),
        *(
            f"{SNAPSHOT_PARTITION}/source=contributors/repo={repo}/page=001.json"
            for repo in ("core", "quiet")
        ),
    }
    assert records_by_path[f"{COMMITS_PARTITION}/repo=quiet/page=001.json"] == []
    assert sorted(
        records_by_path[f"{COMMITS_PARTITION}/repo=core/page=001.json"],
        key=lambda record: record["sha"],
    ) == [
        {field: record[field] for field in ("sha", "commit", "author")}
        for record in (
            commit("a", message='Two\r\n"lines" \U0001f980'),
            commit("b", None),
        )
    ]
    assert records_by_path[
        f"{SNAPSHOT_PARTITION}/source=contributors/repo=core/page=001.json"
    ] == [
        {"login": "ann", "id": None, "name": None, "contributions": 12, "type": "User"},
        {
            "login": None,
            "id": None,
            "name": "Kim",
            "contributions": 1,
            "type": "Anonymous",
        },
    ]
    assert collect_sorted_rows(
        summary_df, "source", "repo_name", "item_count", "anonymous_count"
    ) == [
        ("commits", "core", 2, None),
        ("commits", "quiet", 0, None),
        ("contributors", "core", 2, 1),
        ("contributors", "quiet", 0, 0),
        ("repos", None, 1, None),
    ]


def test_land_commits_is_idempotent(spark, zone, root, busy_commits):
    runs_df = make_input_df(spark, "extraction_runs", [run()])
    landing.land_commits(zone, runs_df, busy_commits)
    files_before = read_files_recursively(root)

    landing.land_commits(
        RawZone(spark, str(root)), runs_df, busy_commits.repartition(5)
    )
    assert read_files_recursively(root) == files_before


def test_pages_written_in_parallel_pass_validation(spark, zone):
    commits_df = make_input_df(
        spark, "raw_commits", [commit(make_sha(i)) for i in range(3_000)]
    )
    landing.land_commits(zone, create_single_run(spark, ORG, EXTRACT_DATE), commits_df)
    assert (
        collect_sorted_rows(compute_file_statuses(zone.files()), "status")
        == [("ok",)] * 30
    )


def test_lands_most_recently_pushed_active_repositories_in_order(spark, zone, root):
    repos = [
        repository(1, "older", "2026-03-14T12:00:00Z"),
        repository(2, "oldest", "2025-01-01T12:00:00Z"),
        repository(3, "newest", "2026-03-15T08:00:00Z", archived=None),
        repository(4, "archived", "2026-03-15T07:00:00Z", archived=True),
    ]
    landing.land_repositories(
        zone,
        create_single_run(spark, ORG, EXTRACT_DATE, repo_limit=2),
        make_input_df(spark, "raw_repos", repos),
    )

    (text,) = read_files_recursively(root).values()
    assert [record["name"] for record in json.loads(text)] == ["newest", "older"]
    assert not {"org", "place", "list_position"} & set(json.loads(text)[0])


def test_empty_selection_writes_no_pages(spark, zone, root):
    repos_df = make_input_df(spark, "raw_repos", [repository(1, "core")])
    assert landing.land_repositories(
        zone, create_single_run(spark, ORG, EXTRACT_DATE, repo_limit=0), repos_df
    ).isEmpty()
    assert read_files_recursively(root) == {}


def test_extraction_window_starts_on_whole_second_and_has_no_upper_bound(
    spark, zone, root
):
    timestamps = {
        "on": "2026-02-14T06:00:07Z",
        "early": "2026-02-14T06:00:06Z",
        "far": "2099-01-01T00:00:00Z",
    }
    commits_df = make_input_df(
        spark,
        "raw_commits",
        [commit(sha, at=timestamps.get(sha)) for sha in (*timestamps, "undated")],
    )
    report_df = landing.land_commits(
        zone, make_input_df(spark, "extraction_runs", [run()]), commits_df
    )

    (text,) = read_files_recursively(root).values()
    assert {record["sha"] for record in json.loads(text)} == {"on", "far"}
    assert collect_sorted_rows(report_df, "item_count", "since") == [
        (2, "2026-02-14T06:00:07Z")
    ]


def test_rerun_removes_stale_pages_and_directories(spark, zone, root, busy_commits):
    runs_df = make_input_df(
        spark,
        "extraction_runs",
        [run(9, ["core"], window_days=7), run(1), run(2, org="other")],
    )
    report_df = landing.reland_commits(zone, runs_df, busy_commits)

    other_org_path = (
        f"org=other/extract_date={EXTRACT_DATE}/source=commits/repo=core/page=001.json"
    )
    assert set(read_files_recursively(root)) == {
        f"{COMMITS_PARTITION}/repo=core/page=001.json",
        other_org_path,
    }
    assert not (root / COMMITS_PARTITION / "repo=docs").exists()
    assert collect_sorted_rows(report_df.drop("extract_date")) == [
        (ORG, 9, 2, 1, 1, 1),
        ("other", 2, 1, 1, 1, 1),
    ]


def test_all_queued_runs_land_in_order(spark, zone, root, busy_commits, monkeypatch):
    paths_per_run, original_replace = [], zone.replace

    def replace_and_record_paths(folders, new_pages):
        result = original_replace(folders, new_pages)
        paths_per_run.append(set(read_files_recursively(root)))
        return result

    monkeypatch.setattr(zone, "replace", replace_and_record_paths)
    runs_df = make_input_df(
        spark,
        "extraction_runs",
        [run(run_id, [f"r{run_id}"]) for run_id in (3, 0, 5, 1, 4, 2)],
    )
    report_df = landing.reland_commits(zone, runs_df, busy_commits)

    assert paths_per_run == [
        {f"{COMMITS_PARTITION}/repo=r{run_id}/page=001.json"} for run_id in range(6)
    ]
    assert collect_sorted_rows(report_df, "run_id", "run_count", "page_count") == [
        (5, 6, 1)
    ]


def test_superseded_pages_from_previous_job_are_archived(
    spark, root, warehouse, busy_commits
):
    def run_landing_job(*runs: dict) -> RawZone:
        zone = RawZone(spark, str(root))
        landing.land_commits(
            zone, make_input_df(spark, "extraction_runs", list(runs)), busy_commits
        )
        return zone

    run_landing_job(run(), run(2, org="other"))
    (root / COMMITS_PARTITION / "repo=core/notes.txt").write_text("not a page")
    files_before = read_files_recursively(root)
    zone = run_landing_job(run(3, ["core"], window_days=7))

    superseded_paths = {
        f"{COMMITS_PARTITION}/repo={name}.json"
        for name in ("core/page=002", "core/page=003", "docs/page=001")
    }
    (archive_dir,) = root.with_name(f"{root.name}-superseded").iterdir()
    assert read_files_recursively(archive_dir) == {
        path: files_before[path] for path in superseded_paths
    }
    assert (
        set(read_files_recursively(root))
        == {path for (path,) in collect_sorted_rows(zone.listing(), "path")}
        == set(files_before) - superseded_paths
    )
    assert not (root / COMMITS_PARTITION / "repo=docs").exists()
    await_all(*feeds.start_page_ingest(zone.stream(), warehouse))
    assert collect_sorted_rows(
        feeds.read_feed(spark, warehouse, feeds.INGESTED_COMMITS), "sha"
    ) == [("new",), ("o",)]


def test_pagination_is_independent_of_band_size(spark, busy_commits, monkeypatch):
    contributors_df = make_input_df(
        spark,
        "raw_contributors",
        [contributor(i % 150, f"u{i % 150}") for i in range(230)],
    )
    source_dfs = {
        "commits": busy_commits.union(busy_commits),
        "contributors": contributors_df,
    }
    expected = collect_sorted_rows(
        snapshot_pages(create_single_run(spark, ORG, EXTRACT_DATE), source_dfs)
    )
    monkeypatch.setattr(pages, "RECORDS_PER_BAND", 37)
    assert (
        collect_sorted_rows(
            snapshot_pages(create_single_run(spark, ORG, EXTRACT_DATE), source_dfs)
        )
        == expected
    )


def test_write_rejects_path_traversal(spark, zone, tmp_path):
    with pytest.raises(Exception, match="leads out of the raw zone"):
        zone.write(
            spark.createDataFrame(
                [("../escaped.json", "[]")], "path string, body string"
            )
        )
    assert read_files_recursively(tmp_path) == {}


def test_restarted_analysis_skips_completed_landing(spark, zone, warehouse, pages_of):
    end_to_end.land_pending(
        zone, warehouse, create_single_run(spark, ORG, EXTRACT_DATE), pages_of
    )

    rerun_df = create_single_run(
        spark, ORG, EXTRACT_DATE, started_at=datetime(2026, 3, 16, 9, tzinfo=UTC)
    )
    report_df = end_to_end.extract_and_report(
        zone, warehouse, rerun_df, lambda _: pytest.fail("landed again")
    )
    assert collect_sorted_rows(
        report_df, "repo_name", "stargazers_count", "commit_count_30d"
    ) == [("core", 40, 2)]


def test_new_root_or_missing_page_triggers_relanding(
    spark, zone, tmp_path, warehouse, pages_of
):
    runs_df = create_single_run(spark, ORG, EXTRACT_DATE)
    new_root = tmp_path / "elsewhere"
    end_to_end.land_pending(zone, warehouse, runs_df, pages_of)
    report_df = end_to_end.extract_and_report(
        RawZone(spark, str(new_root)), warehouse, runs_df, pages_of
    )
    assert collect_sorted_rows(report_df, "repo_name", "commit_count_30d") == [
        ("core", 2)
    ]

    files_before = read_files_recursively(new_root)
    (new_root / COMMITS_PARTITION / "repo=core/page=001.json").unlink()
    end_to_end.land_pending(RawZone(spark, str(new_root)), warehouse, runs_df, pages_of)
    assert read_files_recursively(new_root) == files_before


@pytest.mark.parametrize(
    "last_window, gap_days", [(7, [(3.0,), (3.0,)]), (18, [(2.0,)]), (20, [])]
)
def test_long_window_closes_earlier_coverage_gaps(spark, last_window, gap_days):
    windows = {1: 7, 11: 7, 21: last_window}
    runs = [
        run(day, ["core"], day=date(2026, 1, day), window_days=days)
        for day, days in windows.items()
    ]
    gaps_df = coverage_gaps(
        make_input_df(spark, "extraction_runs", runs),
        make_input_df(spark, "raw_commits", []),
    )
    assert collect_sorted_rows(gaps_df, "gap_days") == gap_days


def test_extract_date_defaults_to_utc_start_date(spark):
    runs_df = create_single_run(
        spark, ORG, started_at=datetime.fromisoformat("2026-03-16T22:00:00-08:00")
    )
    assert collect_sorted_rows(runs_df, "extract_date", "deep_dive_repos") == [
        (date(2026, 3, 17), None)
    ]
