"""Commit activity per issue, pull request or ticket referenced in commit messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.plans.history.commits import commit_history
from forgelens.schemas import REPO_KEYS
from forgelens.sources.tables import read_commits

# Matches an issue number (#123) or a ticket ID (ABC-123), unless it is part of a longer word.
_ISSUE_REFERENCE_PATTERN = r"(?<!\w)(?:#|[A-Z]{2,}+-)\d++(?!\w)"


def issue_references(raw_commits: DataFrame) -> DataFrame:
    """Return commit and author counts and first and last commit times per repository and verbatim ``reference``."""
    references = F.array_distinct(
        F.regexp_extract_all("commit.message", F.lit(_ISSUE_REFERENCE_PATTERN), 0)
    ).alias("references")
    mentions = commit_history(raw_commits, references).withColumn(
        "reference", F.explode("references")
    )
    return mentions.groupBy(*REPO_KEYS, "reference").agg(
        F.count("*").alias("commit_count"),
        F.count_distinct("author_login").alias("author_count"),
        F.min("commit_timestamp").alias("first_commit_at"),
        F.max("commit_timestamp").alias("last_commit_at"),
    )


def query_issue_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commit count, author count and time range of each referenced issue, pull request or ticket."""
    return issue_references(read_commits(spark, data_dir))
