"""Evaluation metrics that compare predictions with actual outcomes."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tallyard.functions.columns import ColumnOrName, as_column, build_struct, rows
from tallyard.functions.numbers import safe_divide, weighted_mean
from tallyard.operators.quantiles import rank_distinct_values


def compare_predictors(
    df: DataFrame, actual: ColumnOrName, predictors: Mapping[str, Column]
) -> DataFrame:
    """Return one row of metrics per ``predictor``, for comparing a model with its baselines.

    ``auc`` is the exact ROC AUC, with ``actual > 0`` as the positive class and ties counted as half; it is null
    unless both classes occur. Also returns the mean squared error and the mean predicted and actual values.
    """
    long_df = df.select(
        as_column(actual).cast("double").alias("actual"),
        rows(
            *[
                build_struct(predictor=lit(name), prediction=value.cast("double"))
                for name, value in predictors.items()
            ]
        ),
    )
    aggregations = {
        "positives": count_if(col("actual") > 0),
        "actual": F.sum("actual"),
        "squared_error": F.sum(F.pow(col("prediction") - col("actual"), 2)),
    }
    mid_rank = col("below") + (col("weight") + 1) / 2
    num_examples = F.sum("weight")
    num_positives = F.sum("positives").cast("double")
    u_statistic = (
        F.sum(col("positives") * mid_rank) - num_positives * (num_positives + 1) / 2
    )
    return (
        rank_distinct_values(
            long_df.dropna(), "prediction", ["predictor"], aggregations
        )
        .groupBy("predictor")
        .agg(
            num_examples.alias("examples"),
            safe_divide(
                u_statistic, num_positives * (num_examples - num_positives)
            ).alias("auc"),
            safe_divide(F.sum("squared_error"), num_examples).alias(
                "mean_squared_error"
            ),
            weighted_mean("value", "weight").alias("mean_prediction"),
            safe_divide(F.sum("actual"), num_examples).alias("mean_actual"),
        )
    )
