"""End-to-end CLI tests, from extraction to reporting."""

from functools import partial
from pathlib import Path

import pytest

from forgelens import cli
from forgelens.sources.rest_api import ApiClient, Response
from tests.compare import collect_sorted_rows
from tests.records import (
    EXTRACT_DATE,
    ORG,
    append_rows,
    commit,
    contributor,
    repository,
    run,
)


@pytest.fixture(autouse=True)
def clean_environment(monkeypatch):
    for env_var in (
        cli.TOKEN_ENV_VAR,
        cli.ORG_ENV_VAR,
        cli.LIMIT_ENV_VAR,
        cli.REPOS_ENV_VAR,
        cli.WINDOW_ENV_VAR,
    ):
        monkeypatch.delenv(env_var, raising=False)


@pytest.fixture
def command(spark, capsys):
    """Return a helper that runs a command, asserts its exit status and returns its output without spaces."""

    def run_cli(*args, status: int = 0) -> str:
        assert cli.main([str(arg) for arg in args], spark) == status
        captured = capsys.readouterr()
        return (captured.err if status else captured.out).replace(" ", "")

    return run_cli


@pytest.fixture
def tables(spark, tmp_path) -> str:
    return append_rows(
        tmp_path / "tables",
        raw_repos=[repository(1, "core", stargazers_count=40, forks_count=4)],
        raw_commits=[commit("a"), commit("b")],
        raw_contributors=[contributor(1, name="Kim")],
    )


def test_extract_inspect_and_analyze(command, tables, tmp_path, warehouse):
    raw_root_args = ("--raw-root", tmp_path / "raw")
    extract_args = (
        "extract",
        *raw_root_args,
        "--org",
        ORG,
        "--date",
        EXTRACT_DATE,
        "--tables",
        tables,
    )

    assert "|commits|core|2|" in command(*extract_args, "--sources", "repos", "commits")
    assert "|contributors|core|1|NULL|absent|" in command(
        "restart-plan", *raw_root_args
    )
    assert "|contributors|core|1|1|" in command(
        *extract_args, "--sources", "contributors"
    )
    assert "|commits|core|2|" in command("summary", *raw_root_args)
    assert f"|{ORG}|{EXTRACT_DATE}|3|1|true|" in command("snapshots", *raw_root_args)
    assert command("manifest", *raw_root_args).count("page=001.json") == 3
    assert "|commits|sha|string|2|1.0|" in command(
        "schema-drift", *raw_root_args, "--lines", 99
    )
    assert (
        command("compact", *raw_root_args, "--warehouse", warehouse).count(
            "page=001.json"
        )
        == 4
    )
    assert (
        command("validate", *raw_root_args, "--warehouse", warehouse).count("|ok|") == 3
    )
    analyze_output = command("analyze", *raw_root_args, "--warehouse", warehouse)
    bronze_counts = "|3|0|1|2|1|"
    silver_count = "|commits|2|"
    preview = "|1|core|NULL|40|4|"
    report = "|1|core|40|4|2|"
    assert all(
        line in analyze_output
        for line in (bronze_counts, silver_count, preview, report)
    )
    assert "|core|2|" in command("table", "repo_activity", "--warehouse", warehouse)


def test_extracts_and_ingests_multiple_orgs(command, tmp_path, warehouse, monkeypatch):
    def fake_transport(url, headers, timeout):
        return Response(200, '[{"sha": "abc"}]' if "/commits?" in url else "[]")

    # Dummy token, not a real credential.
    monkeypatch.setenv(cli.TOKEN_ENV_VAR, "made-up-token")
    monkeypatch.setattr(cli, "ApiClient", partial(ApiClient, transport=fake_transport))
    raw_root_args = ("--raw-root", tmp_path / "raw")
    runs = [run(run_id, ["core"], org=f"org{run_id}") for run_id in (1, 2)]

    command(
        "extract-runs",
        *raw_root_args,
        "--tables",
        append_rows(tmp_path / "tables", extraction_runs=runs),
    )
    ingest_output = command("ingest", *raw_root_args, "--warehouse", warehouse)
    assert all(
        f"|org{run_id}|{EXTRACT_DATE}|core|abc|" in ingest_output for run_id in (1, 2)
    )


def test_extract_and_report(command, tables, tmp_path, warehouse):
    path_args = (
        "--raw-root",
        tmp_path / "raw",
        "--warehouse",
        warehouse,
        "--tables",
        tables,
    )
    assert "|1|core|40|4|2|" in command(
        "extract-and-report", *path_args, "--org", ORG, "--date", EXTRACT_DATE
    )


def test_since_overrides_window_days(command, tables, tmp_path):
    append_rows(
        Path(tables), raw_commits=[commit("just-before", at="2026-03-10T11:59:59Z")]
    )
    extract_args = (
        "extract",
        "--raw-root",
        tmp_path / "raw",
        "--org",
        ORG,
        "--date",
        EXTRACT_DATE,
        "--tables",
        tables,
    )
    time_range_args = ("--window-days", 1, "--since", "2026-03-10T13:00:00+01:00")
    assert "|commits|core|2|" in command(
        *extract_args, "--sources", "commits", *time_range_args
    )


@pytest.mark.parametrize(
    "job", [["analyze"], ["analyze", "--all"], ["promote"]], ids=" ".join
)
def test_error_suggests_correct_raw_root_when_given_parent_directory(
    command, tmp_path, warehouse, job
):
    partition_dir = (
        tmp_path / f"raw/github/org={ORG}/extract_date={EXTRACT_DATE}/source=repos"
    )
    partition_dir.mkdir(parents=True)
    (partition_dir / "page=001.json").write_text("[]")
    assert "raw/github" in command(
        *job, "--raw-root", tmp_path / "raw", "--warehouse", warehouse, status=1
    )


def test_query_writes_full_result_to_parquet(spark, command, tables, tmp_path):
    command("query", "repo_activity", "--tables", tables, "--output", tmp_path / "out")
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        (ORG, EXTRACT_DATE, "core", 2)
    ]


def test_invalid_usage_prints_descriptive_errors(command, tables, tmp_path):
    assert cli.TOKEN_ENV_VAR in command(
        "extract", "--raw-root", tmp_path, "--org", ORG, status=1
    )
    assert "nopages" in command("summary", "--raw-root", tmp_path / "absent", status=1)
    assert "noquery" in command("query", "nonsense", "--tables", tables, status=1)
    assert "--warehouse" in command(
        "query", "repo_activity", "--tables", tables, "--warehouse", tmp_path, status=1
    )


def test_list_prints_query_names_and_descriptions(command):
    assert "bus_factorHowmucheachrepository" in command("list")


def test_config_precedence_is_cli_then_env_then_defaults(monkeypatch):
    def parse_settings(*args: str) -> tuple:
        options = cli.build_parser().parse_args(["extract", "--raw-root", "raw", *args])
        return options.org, options.repos, options.limit, options.window_days

    assert parse_settings("--org", "a") == ("a", None, 200, 30)
    monkeypatch.setenv(cli.ORG_ENV_VAR, " b ")
    monkeypatch.setenv(cli.REPOS_ENV_VAR, "x, y,,")
    monkeypatch.setenv(cli.LIMIT_ENV_VAR, "5")
    monkeypatch.setenv(cli.WINDOW_ENV_VAR, "7")
    assert parse_settings() == ("b", ["x", "y"], 5, 7)
    assert parse_settings("--limit", "9") == ("b", ["x", "y"], 9, 7)
