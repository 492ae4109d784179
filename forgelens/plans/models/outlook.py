"""Four-week forecasts of contributor retention and repository commit volume.

Both models are backtested on the latest four weeks. Each organisation's cutoff is 28 days before its last
snapshot. A model is trained to predict the 28 days before the cutoff from earlier activity, and then
predicts the 28 days after it. Commits on or after the cutoff are used only for evaluation.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.functions.people import is_bot
from forgelens.operators.joins import join_skewed
from forgelens.plans.activity.timeseries import daily_commits
from forgelens.plans.history.commits import commit_history
from forgelens.plans.history.snapshots import get_org_date_ranges
from forgelens.plans.models.fitting import (
    REG_PARAM,
    FitResult,
    classify,
    evaluate_roc_auc,
)
from forgelens.schemas import REPO_KEYS
from forgelens.sources.scratch import materialize
from forgelens.sources.tables import read_commits

HORIZON_DAYS = 28


def track_records(
    raw_commits: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Build time-based training and test sets with each key's prior activity features and ``next_commits`` target."""
    daily_counts = join_skewed(
        daily_commits(commit_history(raw_commits), *keys),
        get_org_date_ranges(raw_commits),
        ["org"],
    )
    horizons_back = F.when(F.col("is_training"), 2).otherwise(1)
    age_days = F.datediff("last_day", "activity_date") - horizons_back * HORIZON_DAYS
    commit_count = F.col("commit_count")

    def sum_commits_if(condition: Column) -> Column:
        return F.sum(F.when(condition, commit_count).otherwise(0))

    features = (
        daily_counts.dropna(subset=keys)
        .withColumn("is_training", F.explode(F.lit([True, False])))
        .groupBy(*keys, "is_training")
        .agg(
            sum_commits_if(age_days > 0).alias("all_commits"),
            sum_commits_if(age_days.between(1, HORIZON_DAYS // 2)).alias(
                "latest_commits"
            ),
            sum_commits_if(age_days.between(1, HORIZON_DAYS)).alias("recent_commits"),
            sum_commits_if(age_days.between(HORIZON_DAYS + 1, 2 * HORIZON_DAYS)).alias(
                "older_commits"
            ),
            F.count_if(age_days.between(1, 2 * HORIZON_DAYS)).alias("active_days"),
            F.min(F.when(age_days > 0, age_days)).alias("idle_days"),
            sum_commits_if(age_days.between(1 - HORIZON_DAYS, 0)).alias("next_commits"),
        )
    )
    features = materialize(features.filter(F.col("all_commits") > 0), "track-records")
    return features.filter("is_training"), features.filter(~F.col("is_training"))


def predict_contributor_return(raw_commits: DataFrame) -> FitResult:
    """Predict the probability that each author commits to the same repository again, using logistic regression."""
    feature_cols = (
        "latest_commits",
        "recent_commits",
        "older_commits",
        "active_days",
        "idle_days",
    )
    features = array_to_vector(
        F.array(
            *map(F.log1p, feature_cols), is_bot(F.col("author_login")).cast("double")
        )
    )
    train_df, test_df = (
        df.withColumns({"features": features, "label": F.col("next_commits") > 0})
        for df in track_records(raw_commits, [*REPO_KEYS, "author_login"])
    )
    scored, method = classify(train_df, test_df, "return_probability")
    predictions = scored.select(
        *REPO_KEYS,
        "author_login",
        F.col("all_commits").alias("prior_commits"),
        F.col("label").alias("returned"),
        "return_probability",
    )
    return FitResult(
        predictions,
        evaluate_roc_auc(predictions, "returned", "return_probability"),
        method,
    )


def forecast_commits(raw_commits: DataFrame) -> FitResult:
    """Forecast each repository's commits for the next four weeks and compare with naively repeating the last four.

    A Poisson regression predicts a multiplier on a baseline computed from the last eight weeks. Its features
    are normalised by that baseline, so it generalises to repositories far larger than any in training.
    If no repository has enough history to train on, the forecast falls back to the baseline, as noted in the report.
    """
    recent = F.col("recent_commits")
    older = F.col("older_commits")
    baseline = (recent + older + 1) / 2
    features = [
        (recent - older) / baseline,
        (2 * F.col("latest_commits") - recent) / baseline,
        1 / F.sqrt(baseline),
    ]
    train_df, test_df = (
        df.withColumns(
            {"features": array_to_vector(F.array(*features)), "offset": F.log(baseline)}
        )
        for df in track_records(raw_commits, REPO_KEYS)
    )
    if train_df.isEmpty():
        forecasts = test_df.withColumn("prediction", baseline)
        method = "unchanged level"
    else:
        estimator = GeneralizedLinearRegression(
            family="poisson",
            labelCol="next_commits",
            offsetCol="offset",
            regParam=REG_PARAM,
            tol=1e-4,
        )
        forecasts = estimator.fit(train_df).transform(test_df)
        method = "Poisson regression"
    predictions = forecasts.select(
        *REPO_KEYS,
        recent.alias("prior_commits"),
        F.col("next_commits").alias("actual_commits"),
        F.col("prediction").alias("forecast_commits"),
    )

    def relative_error(prediction_col: str) -> Column:
        return F.try_divide(
            F.sum(F.abs(F.col(prediction_col) - F.col("actual_commits"))),
            F.sum("actual_commits"),
        )

    report = predictions.agg(
        F.count("*").alias("repositories"),
        relative_error("forecast_commits").alias("forecast_error"),
        relative_error("prior_commits").alias("repeat_error"),
    )
    return FitResult(predictions, report, method)


def query_predict_contributor_return(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return each author's probability of committing again in the next four weeks, with the actual outcome."""
    return predict_contributor_return(read_commits(spark, data_dir)).publish(
        "contributor_return", warehouse
    )


def query_forecast_commits(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return each repository's forecast and actual commit counts for the next four weeks."""
    return forecast_commits(read_commits(spark, data_dir)).publish(
        "commit_forecast", warehouse
    )
