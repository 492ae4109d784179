"""Scorecards for selected repositories, and the correlation between stars and commit activity."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgelens.functions.people import is_bot
from forgelens.operators.joins import join_skewed
from forgelens.plans.layers import gold, silver
from forgelens.schemas import SNAPSHOT_KEYS, SNAPSHOT_REPO_KEYS
from forgelens.sources.scratch import materialize
from forgelens.sources.tables import read_commits


def activity_profile(commits: DataFrame) -> DataFrame:
    """Compute commit, bot commit and author counts, and the top author's share, per snapshot and repository."""
    count = F.col("count")
    login = F.col("author_login")
    attributed_count = F.when(login.isNotNull(), count)
    commits_per_author = commits.groupBy(gold.SNAPSHOT_AUTHOR_KEYS).count()
    return commits_per_author.groupBy(SNAPSHOT_REPO_KEYS).agg(
        F.sum(count).alias("commit_count_30d"),
        F.sum(F.when(is_bot(login), count).otherwise(0)).alias("bot_commits"),
        F.count(login).alias("active_authors"),
        (F.max(attributed_count) / F.sum(attributed_count)).alias("top_author_share"),
    )


def repository_scorecard(
    repositories: DataFrame, commits: DataFrame, contributor_counts: DataFrame
) -> DataFrame:
    """Return one row per selected repository with its stars, :func:`activity_profile` and contributor count."""
    activity_cols = ["commit_count_30d", "bot_commits", "active_authors"]
    repo_cols = [*SNAPSHOT_KEYS, "repo_id", "repo_name", "stargazers_count"]
    return (
        repositories.join(activity_profile(commits), SNAPSHOT_REPO_KEYS, "left")
        .join(contributor_counts, SNAPSHOT_REPO_KEYS, "left")
        .fillna(0, [*activity_cols, "contributor_count_snapshot"])
        .select(
            *repo_cols, *activity_cols, "top_author_share", "contributor_count_snapshot"
        )
    )


def popularity_correlation(popularity: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations of stars and commits, per organisation and overall (null ``org``).

    Repositories without commits are excluded, because in most cases their commits were never fetched.
    """
    observations = popularity.filter(
        "stargazers_count IS NOT NULL AND commit_count_30d > 0"
    ).select(
        F.explode(F.array("org", F.lit(None))).alias("org"),
        F.col("stargazers_count").alias("stars"),
        F.col("commit_count_30d").alias("commits"),
    )
    observations = materialize(observations, "observations")
    ranked = observations
    for metric in ("stars", "commits"):
        ranked = join_skewed(ranked, _mean_ranks(observations, metric), ["org", metric])
    return ranked.groupBy("org").agg(
        F.count("*").alias("observation_count"),
        _correlation("stars", "commits").alias("pearson"),
        _correlation("stars_rank", "commits_rank").alias("spearman"),
    )


def query_repository_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stars, commit activity, bot activity, top author share and contributor count per repository."""
    return repository_scorecard(
        silver.query_silver_repositories(spark, data_dir),
        silver.select_distinct_commits(read_commits(spark, data_dir), "author_login"),
        gold.query_contributor_counts(spark, data_dir),
    )


def query_popularity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the correlation between stars and commit activity."""
    return popularity_correlation(gold.query_popularity_vs_activity(spark, data_dir))


def _mean_ranks(observations: DataFrame, metric: str) -> DataFrame:
    """Rank each value of ``metric``, averaging ties. Only distinct values are sorted, and their cardinality is low."""
    cumulative_count = F.sum("count").over(Window.partitionBy("org").orderBy(metric))
    mean_rank = cumulative_count - (F.col("count") - 1) / 2
    return (
        observations.groupBy("org", metric)
        .count()
        .select("org", metric, mean_rank.alias(f"{metric}_rank"))
    )


def _correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null if a column is constant, where Spark's ``corr`` would divide by zero."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    )
