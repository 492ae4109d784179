"""Resolve revert chains, including reverts of reverts, to the original commit that they undo or restore."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.operators.chains import find_chain_roots
from forgelens.operators.joins import join_skewed
from forgelens.plans.history.commits import commit_history
from forgelens.schemas import COMMIT_KEYS, REPO_KEYS
from forgelens.sources.tables import read_commits

# Matches the line that git revert adds to the commit message and captures the reverted SHA.
_REVERT_PATTERN = "This reverts commit ([0-9a-f]{40})"


def resolve_revert_chains(raw_commits: DataFrame) -> DataFrame:
    """Return each revert with the root commit of its chain and whether it ``restores`` that commit's changes."""
    target_sha = F.regexp_extract("commit.message", _REVERT_PATTERN, 1).alias(
        "target_sha"
    )
    reverts = (
        commit_history(raw_commits, target_sha)
        .filter(F.col("target_sha") != "")
        .select(*COMMIT_KEYS, "target_sha")
    )
    chains = find_chain_roots(reverts, REPO_KEYS, "sha", "target_sha")

    known_shas = (
        raw_commits.select(*REPO_KEYS, F.col("sha").alias("root"))
        .distinct()
        .withColumn("root_found", F.lit(True))
    )
    return join_skewed(chains, known_shas, [*REPO_KEYS, "root"], "left").select(
        *COMMIT_KEYS,
        "target_sha",
        F.col("root").alias("root_sha"),
        "depth",
        F.isnotnull("root_found").alias("root_found"),
        (F.col("depth") % 2 == 0).alias("restores"),
    )


def query_revert_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commits that only revert or reapply others, to distinguish churn from real activity."""
    return resolve_revert_chains(read_commits(spark, data_dir))
