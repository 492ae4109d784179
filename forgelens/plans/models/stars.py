"""Estimate a repository's expected star count from its activity."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.plans.activity.popularity import activity_profile
from forgelens.plans.layers import silver
from forgelens.plans.models.fitting import FitResult
from forgelens.schemas import SNAPSHOT_KEYS, SNAPSHOT_REPO_KEYS
from forgelens.sources.scratch import materialize
from forgelens.sources.tables import read_commits

_PREDICTORS = ("commit_count_30d", "author_count")


def fit_expected_stars(repositories: DataFrame, commits: DataFrame) -> FitResult:
    """Regress log stars on log commits and log authors by least squares; ``star_ratio`` is actual over expected.

    The coefficients are derived from means and covariances computed in a single aggregation. The pseudo-inverse
    gives an exact solution even when the predictors are constant or collinear.
    """
    activity = activity_profile(commits).withColumnRenamed(
        "active_authors", "author_count"
    )
    observations = repositories.filter(F.col("stargazers_count") >= 0).join(
        activity, SNAPSHOT_REPO_KEYS
    )
    observations = materialize(
        observations.select(
            *SNAPSHOT_KEYS, "repo_id", "stargazers_count", *_PREDICTORS
        ),
        "observations",
    )

    *features, target = variables = [
        F.log1p(name) for name in (*_PREDICTORS, "stargazers_count")
    ]
    covariance_rows = (
        F.array(*(F.covar_pop(x, y) for y in variables)) for x in variables
    )
    moments = observations.agg(
        F.array(*map(F.avg, variables)), F.array(*covariance_rows)
    ).first()
    means, covariances = (
        np.nan_to_num(np.array(values, dtype=float)) for values in moments
    )
    slopes = np.linalg.pinv(covariances[:-1, :-1], rcond=1e-12) @ covariances[:-1, -1]
    intercept = F.lit(float(means[-1] - slopes @ means[:-1]))

    fitted = sum(
        (float(slope) * x for slope, x in zip(slopes, features)), start=intercept
    )
    report = observations.agg(
        F.count("*").alias("observations"),
        intercept.alias("intercept"),
        *(
            F.lit(float(slope)).alias(f"per_log_{name}")
            for slope, name in zip(slopes, _PREDICTORS)
        ),
    )
    predictions = observations.withColumns(
        {"expected_log_stars": fitted, "star_ratio": F.exp(target - fitted)}
    )
    return FitResult(predictions, report, "least squares")


def query_expected_stars(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compare each repository's actual star count with the count predicted from its activity."""
    commits = silver.select_distinct_commits(
        read_commits(spark, data_dir), "author_login"
    )
    return fit_expected_stars(
        silver.query_silver_repositories(spark, data_dir), commits
    ).publish("stars", warehouse)
