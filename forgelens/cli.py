"""Command-line interface to extract snapshots, maintain and analyse the raw zone, and run queries."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forgelens import catalog
from forgelens.defaults import PREVIEW_LINES, REPO_LIMIT, WINDOW_DAYS
from forgelens.operators.joins import join_skewed
from forgelens.plans.extraction import end_to_end, fetching, landing, pages, runs
from forgelens.plans.layers import analytics, previews, promotion
from forgelens.plans.zone import inventory, records, repair
from forgelens.schemas import SNAPSHOT_KEYS, SOURCES
from forgelens.session import build_session
from forgelens.sources import tables
from forgelens.sources.raw_zone import RawZone
from forgelens.sources.rest_api import API_URL, ApiClient
from forgelens.sources.scratch import materialize
from forgelens.streaming import feeds
from forgelens.streaming.runner import await_all

# Environment variables for the API token and the extraction option defaults.
TOKEN_ENV_VAR = "GITHUB_TOKEN"
ORG_ENV_VAR = "GITHUB_ORG"
LIMIT_ENV_VAR = "REPO_METADATA_LIMIT"
REPOS_ENV_VAR = "DEEP_DIVE_REPOS"
WINDOW_ENV_VAR = "COMMIT_WINDOW_DAYS"


class UsageError(ValueError):
    """Raised when command-line options or environment variables are missing or invalid."""


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in catalog.all_queries().items():
            print(f"{name:32}{_summary_line(query)}")
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("forgelens").setLevel(logging.INFO)
    try:
        result = options.run(spark or build_session(), options)
    except (UsageError, FileNotFoundError) as error:
        print(f"forgelens: {error}", file=sys.stderr)
        return 1
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.lines, truncate=False)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(prog="forgelens", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *required_dir_flags: str
    ) -> argparse.ArgumentParser:
        help_text = _summary_line(handler)
        subparser = commands.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        for flag in required_dir_flags:
            subparser.add_argument(flag, required=True, metavar="FOLDER")
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the whole result to this new Parquet folder",
        )
        subparser.add_argument(
            "--lines",
            type=int,
            default=PREVIEW_LINES,
            help="rows to print (default: %(default)s)",
        )
        return subparser

    extract = add_command("extract", _extract, "--raw-root")
    _add_run_options(extract)
    extract.add_argument(
        "--sources",
        nargs="+",
        choices=SOURCES,
        default=SOURCES,
        help="default: all three",
    )
    _add_run_options(
        add_command(
            "extract-and-report", _extract_and_report, "--raw-root", "--warehouse"
        )
    )
    _add_api_option(
        add_command("extract-runs", _extract_runs, "--raw-root", "--tables")
    )
    _add_snapshot_options(add_command("summary", _summary, "--raw-root"))

    analyze = add_command("analyze", _analyze, "--raw-root", "--warehouse")
    _add_snapshot_options(analyze)
    analyze.add_argument(
        "--all",
        action="store_true",
        help="every snapshot of the zone, showing only table sizes",
    )
    for subparser in (
        analyze,
        add_command("promote", _promote, "--raw-root", "--warehouse"),
    ):
        subparser.add_argument(
            "--limit",
            type=int,
            default=REPO_LIMIT,
            help="repositories (default: %(default)s)",
        )

    add_command("table", _table, "--warehouse").add_argument(
        "name", help="a Silver or Gold table, or 'checks'"
    )

    add_command("snapshots", _snapshots, "--raw-root")
    add_command("manifest", _manifest, "--raw-root")
    add_command("restart-plan", _restart_plan, "--raw-root")
    add_command("schema-drift", _schema_drift, "--raw-root")
    add_command("validate", _validate, "--raw-root", "--warehouse")
    add_command("compact", _compact, "--raw-root", "--warehouse")
    ingest = add_command("ingest", _ingest, "--raw-root", "--warehouse")
    ingest.add_argument(
        "--interval",
        help="keep running and look for pages this often, as in '1 minute'",
    )

    query = add_command("query", _query, "--tables")
    query.add_argument("name", help="see the command 'list'")
    query.add_argument(
        "--warehouse",
        metavar="FOLDER",
        help="keep the tables and checkpoints that the query stores",
    )
    query.add_argument(
        "--raw-root", metavar="FOLDER", help="keep the pages that the query lands"
    )
    commands.add_parser("list", help="List the queries.")
    return parser


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    def add_option(
        flag: str, env_var: str, help_text: str, fallback=None, **kwargs
    ) -> None:
        default = _get_env(env_var) or fallback
        parser.add_argument(
            flag, default=default, help=f"{help_text} (or set {env_var})", **kwargs
        )

    add_option(
        "--org", ORG_ENV_VAR, "the organisation", required=not _get_env(ORG_ENV_VAR)
    )
    add_option(
        "--repos",
        REPOS_ENV_VAR,
        "whose commits and contributors to fetch, as a,b,c; default: all",
        type=_split_names,
    )
    add_option(
        "--limit",
        LIMIT_ENV_VAR,
        "repositories to keep; default: %(default)s",
        REPO_LIMIT,
        type=int,
    )
    add_option(
        "--window-days",
        WINDOW_ENV_VAR,
        "days of commits; default: %(default)s",
        WINDOW_DAYS,
        type=int,
    )
    parser.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="commits from this ISO-8601 instant, not by days",
    )
    parser.add_argument(
        "--date",
        type=date.fromisoformat,
        help="the snapshot's date (default: today in UTC)",
    )
    parser.add_argument(
        "--tables",
        metavar="FOLDER",
        help="take the records from input tables, not from the API",
    )
    _add_api_option(parser)


def _add_api_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--api-url", default=API_URL, help="default: %(default)s")


def _add_snapshot_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--org", help="default: the last in the zone by name")
    parser.add_argument(
        "--date", type=date.fromisoformat, help="default: the organisation's newest"
    )


def _extract(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Land one snapshot of an organisation as JSON pages, and summarise it."""
    zone = RawZone(spark, options.raw_root)
    page_source = _page_source(spark, options, options.sources)
    return inventory.sort_summary(
        landing.land_snapshot(zone, _run(spark, options), page_source, options.sources)
    )


def _extract_and_report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Land one snapshot if not already landed, and report stars versus commits."""
    zone = RawZone(spark, options.raw_root)
    page_source = _page_source(spark, options, SOURCES)
    report = end_to_end.extract_and_report(
        zone, options.warehouse, _run(spark, options), page_source
    )
    return report.orderBy(previews.report_sort_order("popularity_vs_activity"))


def _extract_runs(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Land a snapshot from the API for each run in the extraction_runs table."""
    zone = RawZone(spark, options.raw_root)
    page_source = _api_page_source(options, SOURCES)
    return landing.land_snapshot(
        zone, tables.read_runs(spark, options.tables), page_source
    )


def _summary(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count the records in one snapshot."""
    summary = inventory.summarize_snapshot(
        RawZone(spark, options.raw_root), options.org, options.date
    )
    return inventory.sort_summary(summary)


def _analyze(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Clean and aggregate a snapshot, publish its tables, and show its reports and checks."""
    zone = RawZone(spark, options.raw_root)
    if options.all:
        inventory.require_pages(zone)
        return analytics.run_analytics(zone.files(), options.warehouse, options.limit)
    files = inventory.read_snapshot_files(zone, options.org, options.date)
    row_counts = analytics.run_analytics(files, options.warehouse, options.limit)

    def read_published(name: str) -> DataFrame:
        table = analytics.published_table(spark, options.warehouse, name).read()
        return join_skewed(table, row_counts, SNAPSHOT_KEYS, "left_semi")

    def show(title: str, df: DataFrame) -> None:
        print(title)
        df.drop(*SNAPSHOT_KEYS).show(options.lines, truncate=False)

    show("bronze_counts", read_published("bronze_counts"))
    show("row_counts", row_counts)
    show(
        "repositories",
        previews.repository_preview(
            read_published("repositories"), options.lines
        ).orderBy("line"),
    )
    for name in (*previews.RANKED_REPORTS, *previews.TIMELINE_REPORTS):
        show(name, read_published(name).orderBy(previews.report_sort_order(name)))
    return read_published("checks")


def _promote(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Validate every snapshot, and promote each organisation's latest passing snapshot."""
    return promotion.promote_zone(
        RawZone(spark, options.raw_root), options.warehouse, options.limit
    )


def _table(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show or export the current rows of a published table."""
    return analytics.published_table(spark, options.warehouse, options.name).read()


def _snapshots(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show each organisation's latest snapshot, and which one is read by default."""
    return inventory.get_latest_snapshots(RawZone(spark, options.raw_root).listing())


def _manifest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List every page with its partition keys and size."""
    return inventory.page_manifest(RawZone(spark, options.raw_root).files())


def _restart_plan(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the partitions to refetch and the page to resume each from."""
    return repair.restart_plan(RawZone(spark, options.raw_root).files())


def _schema_drift(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show the record fields and types, and when each first appeared."""
    return records.profile_fields(RawZone(spark, options.raw_root).files())


def _validate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Validate every file, and copy invalid files to a quarantine table."""
    files = materialize(RawZone(spark, options.raw_root).files(), "files")
    return repair.validate_zone(files, options.warehouse)


def _compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compact the records of new and changed pages into a table with fewer, larger files."""
    return records.compact_zone(
        RawZone(spark, options.raw_root).files(), options.warehouse
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Stream the commit pages added since the last run into a cleaned table."""
    await_all(
        *feeds.start_page_ingest(
            RawZone(spark, options.raw_root).stream(),
            options.warehouse,
            options.interval,
        )
    )
    return feeds.read_feed(spark, options.warehouse, feeds.INGESTED_COMMITS)


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one query over a folder of input tables."""
    query = catalog.all_queries().get(options.name)
    if query is None:
        raise UsageError(
            f"there is no query {options.name!r}; the command 'list' shows them all"
        )
    output_dirs = {
        name: path
        for name in ("warehouse", "raw_root")
        if (path := getattr(options, name))
    }
    for name in output_dirs.keys() - inspect.signature(query).parameters.keys():
        raise UsageError(f"{options.name} writes nothing to --{name.replace('_', '-')}")
    return query(spark, options.tables, **output_dirs)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    scope = (options.repos, options.limit, options.window_days)
    return runs.create_single_run(
        spark, options.org, options.date, *scope, since=options.since
    )


def _page_source(
    spark: SparkSession, options: argparse.Namespace, sources: Sequence[str]
) -> pages.PageSource:
    if not options.tables:
        return _api_page_source(options, sources)
    source_records = tables.read_records(spark, options.tables, sources)
    org_records = {
        source: df.filter(df["org"] == options.org)
        for source, df in source_records.items()
    }
    return partial(pages.snapshot_pages, offered=org_records)


def _api_page_source(
    options: argparse.Namespace, sources: Sequence[str]
) -> pages.PageSource:
    token = _get_env(TOKEN_ENV_VAR)
    if not token:
        raise UsageError(f"set {TOKEN_ENV_VAR} to an API token")
    return partial(
        fetching.api_snapshot_pages,
        client=ApiClient(token),
        api_url=options.api_url,
        sources=sources,
    )


def _get_env(env_var: str) -> str:
    return os.environ.get(env_var, "").strip()


def _split_names(text: str) -> list[str]:
    return text.replace(",", " ").split()


def _summary_line(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
