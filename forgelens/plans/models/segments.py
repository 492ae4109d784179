"""Segment contributors by activity, from occasional committers to maintainers."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgelens.functions.people import is_person
from forgelens.functions.times import utc_week
from forgelens.operators.concurrency import run_concurrently
from forgelens.operators.joins import join_skewed
from forgelens.plans.history.commits import read_history
from forgelens.plans.models.fitting import FitResult
from forgelens.schemas import REPO_KEYS
from forgelens.sources.scratch import materialize

FEATURE_COLUMNS = ["commit_count", "repo_count", "active_weeks"]


def author_measures(history: DataFrame) -> DataFrame:
    """Count commits, repositories and active weeks per human author, across all organisations."""
    human_commits = history.filter(is_person(F.col("author_login")))
    return human_commits.groupBy("author_login").agg(
        F.count("*").alias("commit_count"),
        F.count_distinct(*REPO_KEYS).alias("repo_count"),
        F.count_distinct(utc_week("commit_timestamp")).alias("active_weeks"),
    )


def segment_contributors(
    history: DataFrame, num_segments: int = 4, num_runs: int = 4
) -> FitResult:
    """Cluster authors with k-means on standardised log features; segment 0 has the lowest mean commit count.

    Most authors share a feature vector with many others, so each distinct point is clustered once,
    weighted by its author count. The lowest-cost model from ``num_runs`` initialisations is kept.
    """
    authors = materialize(author_measures(history), "authors")
    points = authors.groupBy(FEATURE_COLUMNS).agg(F.count("*").alias("authors"))
    if points.count() <= num_segments:
        clustered = points.withColumn("prediction", F.struct(FEATURE_COLUMNS))
        method = "one segment per distinct point"
    else:
        points = materialize(
            points.withColumn("features", _standardize_features(authors)), "points"
        )
        clustered = _fit_best_kmeans(points, num_segments, num_runs).transform(points)
        method = "k-means"

    centroids = clustered.groupBy("prediction").agg(
        F.sum("authors").alias("authors"),
        *(
            (F.sum(F.col(name) * F.col("authors")) / F.sum("authors")).alias(
                f"mean_{name}"
            )
            for name in FEATURE_COLUMNS
        ),
    )
    segment_id = (
        F.row_number().over(Window.orderBy("mean_commit_count", "prediction")) - 1
    )
    centroids = materialize(
        centroids.select(segment_id.alias("segment"), "*"), "centres"
    )
    segment_lookup = join_skewed(clustered, centroids, ["prediction"]).select(
        *FEATURE_COLUMNS, "segment"
    )
    return FitResult(
        join_skewed(authors, segment_lookup, FEATURE_COLUMNS),
        centroids.drop("prediction"),
        method,
    )


def query_segment_contributors(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return each author's activity features and assignment to one of four segments."""
    return segment_contributors(read_history(spark, data_dir)).publish(
        "contributor_segments", warehouse
    )


def _standardize_features(authors: DataFrame) -> Column:
    log_features = [F.log1p(name) for name in FEATURE_COLUMNS]
    stats = authors.agg(
        *(F.struct(F.avg(value), F.stddev_pop(value)) for value in log_features)
    ).first()
    return array_to_vector(
        F.array(
            *(
                (value - mean) / (stddev or 1)
                for value, (mean, stddev) in zip(log_features, stats)
            )
        )
    )


def _fit_best_kmeans(
    points: DataFrame, num_segments: int, num_runs: int
) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, weightCol="authors", solver="row", seed=seed, tol=1e-3
        ).fit(points)

    return min(
        run_concurrently(points.sparkSession, fit, range(num_runs)),
        key=lambda model: model.summary.trainingCost,
    )
