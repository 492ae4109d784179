"""Shared helpers for classifier training, evaluation and model reporting."""

import logging
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgelens.sources.scratch import scratch_path
from forgelens.sources.stored_table import StoredTable

log = logging.getLogger(__name__)

# Light L2 regularisation keeps coefficients finite when a small training set is perfectly separable.
REG_PARAM = 0.01

_SCORE_DIGITS = 5


def report_table(spark: SparkSession, warehouse: str, model_name: str) -> StoredTable:
    """Return the table that stores the report from the model's latest fit."""
    return StoredTable(spark, f"{warehouse}/{model_name}_report", ["model"])


class FitResult(NamedTuple):
    """A model's ``predictions``, a ``report`` of its fitted parameters or evaluation metrics, and the ``method`` used."""

    predictions: DataFrame
    report: DataFrame
    method: str

    def publish(self, model_name: str, warehouse: str | None = None) -> DataFrame:
        """Store the report, log it, and return the predictions."""
        spark = self.report.sparkSession
        table = report_table(
            spark, warehouse or scratch_path(spark, "warehouse"), model_name
        )
        report = self.report.select(
            F.lit(model_name).alias("model"), F.lit(self.method).alias("method"), "*"
        )
        for row in table.replace(report).collect():
            log.info("%s", row.asDict())
        return self.predictions


def classify(
    train_df: DataFrame, test_df: DataFrame, output_col: str, iterations: int = 50
) -> tuple[DataFrame, str]:
    """Train on ``features`` and ``label``; return ``test_df`` with probabilities in ``output_col``, and the method used.

    Falls back to the smoothed base rate for every row if the training set does not contain both classes.
    """
    num_rows, num_positives = train_df.agg(F.count("*"), F.count_if("label")).first()
    if num_positives in (0, num_rows):
        return (
            test_df.withColumn(output_col, F.lit((num_positives + 1) / (num_rows + 2))),
            "base rate",
        )
    estimator = LogisticRegression(
        family="binomial", regParam=REG_PARAM, maxIter=iterations, tol=1e-4
    )
    model = estimator.fit(train_df.select("features", F.col("label").cast("double")))
    return (
        model.transform(test_df).withColumn(
            output_col, vector_to_array("probability")[1]
        ),
        "logistic regression",
    )


def evaluate_roc_auc(
    predictions: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return a single row with the positive and negative counts and the area under the ROC curve.

    Probabilities are first rounded to five decimal places to bound the number of rows to sort.
    """
    score_counts = predictions.groupBy(
        F.round(probability_col, _SCORE_DIGITS).alias("score")
    ).agg(
        F.count_if(label_col).alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
    )
    negatives_outranked = (
        F.sum("negatives").over(Window.orderBy("score")) - F.col("negatives") / 2
    )
    return score_counts.withColumn(
        "wins", F.col("positives") * negatives_outranked
    ).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.try_divide(
            F.sum("wins"), F.sum("positives").cast("double") * F.sum("negatives")
        ).alias("area_under_roc"),
    )
