"""Paginate the records selected by a run for landing.

A pages DataFrame holds each file's keys, ``path``, ``item_count`` and ``body``. Output is
deterministic regardless of input order or partitioning.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.defaults import PAGE_SIZE
from forgelens.functions.page_json import page_body, record_json
from forgelens.functions.page_paths import page_file_name, page_path
from forgelens.operators.concurrency import run_concurrently
from forgelens.operators.joins import join_skewed, union_by_name
from forgelens.operators.paging import (
    collect_pages,
    page_number,
    rank_in_small_groups,
    rank_records,
    position_on_page,
)
from forgelens.operators.pruning import key_ranges
from forgelens.operators.ranking import number_rows
from forgelens.plans.extraction.runs import (
    commits_in_window,
    get_repos_in_scope,
    snapshot_pruning_filter,
    scope_to_repos,
    select_active_repos,
)
from forgelens.plans.layers.silver import select_distinct_commits
from forgelens.schemas import (
    COMMITS,
    CONTRIBUTORS,
    REPOS,
    SNAPSHOT_KEYS,
    SNAPSHOT_REPO_KEYS,
)
from forgelens.sources.scratch import materialize
from forgelens.sources.tables import read_commits

# A function that takes runs and returns their pages.
PageSource = Callable[[DataFrame], DataFrame]

PAGE_KEYS = [*SNAPSHOT_KEYS, "source", "repo_name", "page"]

# Metadata columns for a record's origin and output position, excluded from its payload.
_PROVENANCE_COLUMNS = {*SNAPSHOT_REPO_KEYS, "list_position", "place"}

# Approximate maximum number of a repository's records sorted by a single task.
RECORDS_PER_BAND = 100_000

_HASH_RANGE = 2**31


def with_record_json(records: DataFrame) -> DataFrame:
    """Add the JSON payload as ``record``, unless that column already holds the original JSON."""
    if "record" in records.columns:
        return records
    return records.withColumn("record", record_json(_record_struct(records)))


def with_page_path(pages: DataFrame) -> DataFrame:
    """Add a ``path`` column derived from the page keys."""
    return pages.withColumn("path", page_path(*map(F.col, PAGE_KEYS)))


def repository_pages(
    raw_repos: DataFrame, runs: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate each run's selected repositories, latest push first. An empty selection produces no pages."""
    selected = with_record_json(select_active_repos(raw_repos, runs))
    ranked = selected.withColumns(
        {"repo_name": F.lit(None).cast("string"), "copies": F.lit(1)}
    )
    return _build_pages(ranked, REPOS, page_size)


def commit_pages(
    raw_commits: DataFrame, runs: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate each in-scope repository's commits in the lookback window, ordered by a hash of ``sha`` to avoid skew."""
    sha_hash = F.pmod(F.xxhash64("sha"), F.lit(_HASH_RANGE))
    band = F.floor(sha_hash / _HASH_RANGE * F.col("offered") / RECORDS_PER_BAND)
    return _paginate_by_repo(
        raw_commits,
        runs,
        COMMITS,
        commits_in_window,
        band,
        F.struct(sha_hash, "sha"),
        page_size,
    )


def contributor_pages(
    raw_contributors: DataFrame, runs: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate all contributors of each in-scope repository, in arrival order."""
    position = F.col("list_position")
    band = F.floor(position / RECORDS_PER_BAND)
    return _paginate_by_repo(
        raw_contributors, runs, CONTRIBUTORS, scope_to_repos, band, position, page_size
    )


def snapshot_pages(runs: DataFrame, offered: Mapping[str, DataFrame]) -> DataFrame:
    """Build pages for each source in ``offered``, reading only the runs' organisations and dates.

    The repositories in scope for commits and contributors are independent of those selected for the repository pages.
    """
    paginators = {
        REPOS: repository_pages,
        COMMITS: commit_pages,
        CONTRIBUTORS: contributor_pages,
    }
    pruning_filter = snapshot_pruning_filter(runs)

    def paginate_source(source: str) -> DataFrame:
        return paginators[source](offered[source].filter(pruning_filter), runs)

    return union_by_name(
        run_concurrently(runs.sparkSession, paginate_source, list(offered))
    )


def paginate_commits(commits: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Assign each cleaned commit a page, position and file name, newest first within its repository."""
    ranked = number_rows(
        commits,
        SNAPSHOT_REPO_KEYS,
        [F.desc_nulls_last("commit_timestamp"), "sha"],
        "place",
    )
    page = page_number(F.col("place"), page_size)
    return ranked.select(
        *SNAPSHOT_REPO_KEYS,
        "sha",
        page.alias("page"),
        position_on_page(F.col("place"), page_size).alias("page_position"),
        page_file_name(page).alias("file_name"),
    )


def query_paginate_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each repository's commits into numbered pages of 100, newest first."""
    return paginate_commits(
        select_distinct_commits(read_commits(spark, data_dir), "commit_timestamp")
    )


def _paginate_by_repo(
    offered: DataFrame,
    runs: DataFrame,
    source: str,
    scope: Callable,
    band: Column,
    sort_key: Column,
    page_size: int,
) -> DataFrame:
    """Paginate the records selected by ``scope``. Repositories that fit in one band (nearly all) are shuffled only once."""
    scoped_repos = materialize(get_repos_in_scope(runs, offered), "listed")
    is_small = F.col("offered") <= RECORDS_PER_BAND
    small_repos = scoped_repos.filter(is_small)
    large_repos = scoped_repos.filter(~is_small)

    # A placeholder row ensures every in-scope repository gets a page 1, showing that it was requested.
    records = union_by_name(
        [
            scope(offered, small_repos).withColumn("record", _record_struct(offered)),
            small_repos.select(SNAPSHOT_REPO_KEYS),
        ]
    )
    # Serialise to JSON after the shuffle, because structs are smaller.
    ranked = rank_in_small_groups(records, SNAPSHOT_REPO_KEYS, sort_key).withColumn(
        "record", record_json(F.col("record"))
    )
    pages = _build_pages(ranked, source, page_size)

    has_large_repos, pruning_filter = key_ranges(large_repos, SNAPSHOT_REPO_KEYS)
    if has_large_repos:
        records = join_skewed(
            with_record_json(scope(offered.filter(pruning_filter), large_repos)),
            large_repos,
            SNAPSHOT_REPO_KEYS,
        )
        placeholders = large_repos.select(
            *SNAPSHOT_REPO_KEYS, F.lit(1).alias("place"), F.lit(1).alias("copies")
        )
        ranked = union_by_name(
            [rank_records(records, SNAPSHOT_REPO_KEYS, band, sort_key), placeholders]
        )
        pages = pages.union(_build_pages(ranked, source, page_size))
    return pages


def _record_struct(records: DataFrame) -> Column:
    return F.struct(
        *(name for name in records.columns if name not in _PROVENANCE_COLUMNS)
    )


def _build_pages(ranked: DataFrame, source: str, page_size: int) -> DataFrame:
    pages = collect_pages(ranked, SNAPSHOT_REPO_KEYS, page_size).withColumns(
        {"source": F.lit(source), "records": F.array_compact("records")}
    )
    item_count = F.array_size("records").cast("long").alias("item_count")
    return with_page_path(
        pages.select(*PAGE_KEYS, item_count, page_body(F.col("records")).alias("body"))
    )
