"""Data quality checks for cleaned snapshots. They report issues but never fail a job."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.operators.joins import union_by_name
from forgelens.plans.layers import silver
from forgelens.schemas import SNAPSHOT_KEYS
from forgelens.sources.tables import read_commits, read_contributors, read_repos


def count_duplicate_commits(
    commits: DataFrame, output_column: str = "duplicate_commits"
) -> DataFrame:
    """Count duplicated commit keys per snapshot. Each key counts once, however many rows it has."""
    return _count_where(
        commits.groupBy(silver.SNAPSHOT_COMMIT_KEYS).count(),
        F.col("count") > 1,
        output_column,
    )


def count_null_timestamps(commits: DataFrame) -> DataFrame:
    """Count commits with a missing or unparseable timestamp per snapshot."""
    return _count_where(commits, F.isnull("commit_timestamp"), "null_commit_timestamps")


def count_anonymous_contributors(contributors: DataFrame) -> DataFrame:
    """Count contributors without a login per snapshot."""
    return _count_where(contributors, F.col("is_anonymous"), "anonymous_contributors")


def final_checks(
    raw_commits: DataFrame, commits: DataFrame, contributors: DataFrame
) -> DataFrame:
    """Run all checks per snapshot. A snapshot passes if its cleaned commits have no duplicates or null timestamps."""
    # Both checks on the cleaned commits share a single scan.
    counts_by_commit = commits.groupBy(silver.SNAPSHOT_COMMIT_KEYS).agg(
        F.count("*").alias("rows"),
        F.count_if(F.isnull("commit_timestamp")).alias("undated"),
    )
    counts = sum_per_snapshot(
        count_duplicate_commits(raw_commits, "raw_duplicate_commits"),
        counts_by_commit.groupBy(SNAPSHOT_KEYS).agg(
            F.count_if(F.col("rows") > 1).alias("duplicate_commits"),
            F.sum("undated").alias("null_commit_timestamps"),
        ),
        count_anonymous_contributors(contributors),
    )
    return counts.withColumn(
        "passed", F.col("duplicate_commits") + F.col("null_commit_timestamps") == 0
    )


def dataset_row_counts(
    datasets: Mapping[str, DataFrame], snapshots: DataFrame
) -> DataFrame:
    """Compute each dataset's ``row_count`` for each of the ``snapshots`` in a single plan, including zero counts."""
    counts = sum_per_snapshot(
        snapshots, *(_count_rows(df, name) for name, df in datasets.items())
    )
    return counts.unpivot(SNAPSHOT_KEYS, list(datasets), "dataset", "row_count")


def layer_row_counts(
    bronze: Mapping[str, DataFrame], cleaned: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each dataset's rows before and after cleaning, for every snapshot present in any dataset."""
    counts = sum_per_snapshot(
        *(_count_rows(df, f"bronze_{name}") for name, df in bronze.items()),
        *(_count_rows(df, f"silver_{name}") for name, df in cleaned.items()),
    )
    stack_args = [
        arg
        for name in bronze
        for arg in (F.lit(name), f"bronze_{name}", f"silver_{name}")
    ]
    return counts.select(
        *SNAPSHOT_KEYS,
        F.stack(F.lit(len(bronze)), *stack_args).alias(
            "dataset", "bronze_rows", "silver_rows"
        ),
    )


def sum_per_snapshot(*count_dfs: DataFrame) -> DataFrame:
    """Combine count DataFrames into one row per snapshot, filling missing counts with 0."""
    unioned = union_by_name(count_dfs)
    count_columns = [name for name in unioned.columns if name not in SNAPSHOT_KEYS]
    return unioned.groupBy(SNAPSHOT_KEYS).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns)
    )


def query_final_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each snapshot passes the data quality checks, with the underlying counts."""
    raw_commits = read_commits(spark, data_dir)
    commit_timestamps = silver.flatten_commits(raw_commits).select(
        *silver.SNAPSHOT_COMMIT_KEYS, "commit_timestamp"
    )
    contributors = silver.dedup_contributors(read_contributors(spark, data_dir))
    return final_checks(
        raw_commits, silver.dedup_commits(commit_timestamps), contributors
    )


def query_layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Bronze and Silver row counts for each source and snapshot."""
    bronze = {
        "repositories": read_repos(spark, data_dir),
        "commits": read_commits(spark, data_dir),
        "contributors": read_contributors(spark, data_dir),
    }
    cleaned = {
        "repositories": silver.clean_repositories(bronze["repositories"]),
        "commits": silver.select_distinct_commits(bronze["commits"]),
        "contributors": silver.dedup_contributors(bronze["contributors"]),
    }
    return layer_row_counts(bronze, cleaned)


def _count_rows(df: DataFrame, output_column: str) -> DataFrame:
    return _count_where(df, F.lit(True), output_column)


def _count_where(df: DataFrame, condition: Column, output_column: str) -> DataFrame:
    renamed = df.withColumnRenamed("snapshot_date", "extract_date")
    return renamed.groupBy(SNAPSHOT_KEYS).agg(
        F.count_if(condition).alias(output_column)
    )
