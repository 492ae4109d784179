"""Standalone queries for each extraction step, giving a dry run of what would be selected and landed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.defaults import PAGE_SIZE
from forgelens.operators.paging import page_number, position_on_page
from forgelens.plans.extraction import runs
from forgelens.schemas import SNAPSHOT_KEYS, SNAPSHOT_REPO_KEYS
from forgelens.sources.tables import (
    read_commits,
    read_contributors,
    read_repos,
    read_runs,
)


def query_filter_active_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repository records eligible for extraction: those not flagged as archived or disabled."""
    return read_repos(spark, data_dir).filter(runs.may_be_active())


def query_select_active_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repository records selected by each snapshot's latest run, with their rank."""
    return runs.select_active_repos(
        read_repos(spark, data_dir), _read_latest_runs(spark, data_dir)
    )


def query_paginate_rows(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the page and position at which each selected repository record would be landed."""
    return query_select_active_repos(spark, data_dir).select(
        *SNAPSHOT_KEYS,
        "list_position",
        page_number(F.col("place"), page_size).alias("page"),
        position_on_page(F.col("place"), page_size).alias("page_position"),
    )


def query_scope_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contributor records of the repositories in scope for each snapshot's latest run."""
    records = read_contributors(spark, data_dir)
    return runs.scope_to_repos(
        records, runs.get_repos_in_scope(_read_latest_runs(spark, data_dir), records)
    )


def query_commit_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commit records within the scope and lookback window of each snapshot's latest run."""
    records = read_commits(spark, data_dir)
    recent_commits = runs.commits_in_window(
        records, runs.get_repos_in_scope(_read_latest_runs(spark, data_dir), records)
    )
    return recent_commits.select(
        *SNAPSHOT_REPO_KEYS, "sha", F.col("commit.author.date").alias("raw_date")
    )


def _read_latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.get_latest_runs(read_runs(spark, data_dir))
