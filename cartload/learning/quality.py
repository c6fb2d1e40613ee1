"""Model evaluation metrics. Each function returns a single-row DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull

# By default, models are trained on data before this date and evaluated on the rest.
TRAIN_CUTOFF_DATE = dt.date(2018, 5, 1)
PROBABILITY_DECIMALS = 4


def evaluate_ranking(
    predictions: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Compute ``nb_scored``, ``nb_positive`` and the ROC AUC, which is null with only one class.

    Probabilities are rounded to four decimals, so the curve has at most 10,001 thresholds.
    """
    bins = predictions.groupBy(
        F.round(probability_col, PROBABILITY_DECIMALS).alias("step")
    ).agg(
        count_if(label_col).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("step")) - col("negatives") / 2
    )
    return bins.withColumn("outranked", negatives_below).selectExpr(
        "zeroifnull(sum(positives + negatives)) AS nb_scored",
        "zeroifnull(sum(positives)) AS nb_positive",
        "try_divide(sum(positives * outranked), double(sum(positives)) * sum(negatives)) AS auc",
    )


def evaluate_regression(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute ``nb_scored``, the mean absolute error and the mean error (bias)."""
    return predictions.selectExpr(
        "count(*) AS nb_scored",
        f"avg(abs({prediction_col} - {label_col})) AS mean_absolute_error",
        f"avg({prediction_col} - {label_col}) AS mean_error",
    )


def evaluate_classification(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute ``nb_scored`` and ``accuracy`` over the rows with a non-null label."""
    return predictions.where(isnotnull(label_col)).selectExpr(
        "count(*) AS nb_scored",
        f"avg(int({prediction_col} <=> {label_col})) AS accuracy",
    )
