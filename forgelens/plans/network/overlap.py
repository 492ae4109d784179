"""Repository pairs that share commits or contributors, within or across organisations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.functions.people import is_person
from forgelens.operators.set_overlap import (
    jaccard,
    pairs_sharing_any,
    find_overlapping_pairs,
    find_similar_pairs,
)
from forgelens.plans.history.commits import read_history
from forgelens.schemas import REPO_KEYS
from forgelens.sources.tables import read_commits, read_contributors


def find_shared_commits(raw_commits: DataFrame) -> DataFrame:
    """Find repository pairs that share a SHA; a ``containment`` of 1 means one's commits are a subset of the other's."""
    return pairs_sharing_any(_build_repo_item_sets(raw_commits, "sha")).select(
        *_pair_name_columns(),
        F.col("size_a").alias("commits_a"),
        F.col("size_b").alias("commits_b"),
        F.col("shared").alias("shared_count"),
        (F.col("shared") / F.least("size_a", "size_b")).alias("containment"),
    )


def compute_repository_overlap(history: DataFrame, min_authors: int = 2) -> DataFrame:
    """Return the repository pairs that share at least ``min_authors`` human commit authors."""
    authors = _build_repo_item_sets(
        history.filter(is_person(F.col("author_login"))), "author_login"
    )
    pairs = find_overlapping_pairs(authors, min_authors)
    return pairs.select(
        *_pair_name_columns(),
        F.col("shared").alias("shared_authors"),
        jaccard().alias("jaccard"),
    )


def find_similar_repositories(
    raw_contributors: DataFrame, threshold: float = 0.5, min_logins: int = 3
) -> DataFrame:
    """Find repository pairs whose all-time human contributors have a Jaccard similarity of at least ``threshold``."""
    logins = _build_repo_item_sets(
        raw_contributors.filter(is_person(F.col("login"))), "login"
    )
    pairs = find_similar_pairs(logins, threshold, min_logins)
    return pairs.select(
        *_pair_name_columns(),
        F.col("shared").alias("shared_logins"),
        jaccard().alias("jaccard"),
    )


def query_shared_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mirrors, forks and renamed repositories, whose shared commits inflate cross-repository totals."""
    return find_shared_commits(read_commits(spark, data_dir))


def query_repository_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repository pairs that share commit authors."""
    return compute_repository_overlap(read_history(spark, data_dir))


def query_similar_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repository pairs with similar contributor lists."""
    return find_similar_repositories(read_contributors(spark, data_dir))


def _build_repo_item_sets(df: DataFrame, item_col: str) -> DataFrame:
    return (
        df.select(*REPO_KEYS, item_col)
        .distinct()
        .select(F.struct(REPO_KEYS).alias("owner"), F.col(item_col).alias("item"))
    )


def _pair_name_columns() -> list[Column]:
    fields = {"org": "org", "repo": "repo_name"}
    return [
        F.col(f"owner_{side}.{field}").alias(f"{prefix}_{side}")
        for side in "ab"
        for prefix, field in fields.items()
    ]
