"""Detect bot commits from the message and timestamp alone, so commits without an account can also be classified."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.functions.people import is_bot
from forgelens.functions.times import utc_day, utc_hour
from forgelens.plans.history.commits import read_history
from forgelens.plans.models.fitting import FitResult, classify, evaluate_roc_auc
from forgelens.schemas import COMMIT_KEYS
from forgelens.sources.scratch import materialize

# Shas are uniformly distributed, so four of the 16 leading digits give an unbiased 25% holdout, consistent across mirrors.
_HOLDOUT_SHA_PATTERN = "^[0-3]"
_NUM_HASH_FEATURES = 2**15


def extract_commit_terms(message: Column, written_at: Column) -> Column:
    """Return the full message's distinct tokens, with numbers normalised, plus first-word, hour and weekday tags."""
    tokens = F.regexp_extract_all(
        F.regexp_replace(F.lower(message), r"\d+", "0"), F.lit(r"[\p{L}0.]+|\S"), 0
    )
    tags = {
        "opens": F.regexp_extract(message, r"\p{L}+", 0),
        "hour": utc_hour(written_at),
        "weekday": F.weekday(utc_day(written_at)),
    }
    tag_terms = F.array(
        *(
            F.concat_ws("=", F.lit(name), value.cast("string"))
            for name, value in tags.items()
        )
    )
    return F.array_union(tag_terms, F.coalesce(tokens, tag_terms))


def detect_bot_commits(history: DataFrame) -> FitResult:
    """Predict ``bot_probability`` for commits without an account and for a 25% holdout of the labelled commits.

    A logistic regression is trained on the remaining commits, with labels derived from the author login.
    """
    terms = extract_commit_terms(F.col("message"), F.col("commit_timestamp")).alias(
        "terms"
    )
    commit_terms = history.select(
        *COMMIT_KEYS, is_bot(F.col("author_login")).alias("label"), terms
    )
    hashing_tf = HashingTF(
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
        inputCol="terms",
        outputCol="features",
    )
    commits = materialize(hashing_tf.transform(commit_terms).drop("terms"), "features")
    should_score = F.isnull("label") | F.col("sha").rlike(_HOLDOUT_SHA_PATTERN)
    scored, method = classify(
        commits.filter(~should_score),
        commits.filter(should_score),
        "bot_probability",
        iterations=25,
    )
    predictions = materialize(
        scored.select(*COMMIT_KEYS, F.col("label").alias("is_bot"), "bot_probability"),
        "scores",
    )
    return FitResult(
        predictions, evaluate_roc_auc(predictions, "is_bot", "bot_probability"), method
    )


def query_detect_bot_commits(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the bot probability of each holdout commit and each commit without an account."""
    return detect_bot_commits(read_history(spark, data_dir)).publish(
        "bot_commits", warehouse
    )
