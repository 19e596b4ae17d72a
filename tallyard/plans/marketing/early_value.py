"""Lifetime value forecasts from new users' early activity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, when

from tallyard.functions.time import DAY
from tallyard.models.evaluation import compare_predictors
from tallyard.models.spending import forecast_spending, build_spending_examples
from tallyard.operators.joins import scalar
from tallyard.plans.defaults import AS_OF, FIRST_FORECAST_COHORT
from tallyard.session import materialize
from tallyard.sources.sinks import OutputDirectory
from tallyard.sources.warehouse import Warehouse


def lifetime_value_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    score_from: date = FIRST_FORECAST_COHORT,
    early_days: int = 7,
    horizon_days: int = 28,
    target: str | None = None,
) -> DataFrame:
    """Predict each user's revenue over the rest of the horizon from their first ``early_days``.

    Trains on users acquired before ``score_from``, and scores later users who have completed their ``early_days``.
    ``later_revenue`` is null until a user's horizon is complete. Writes ``forecasts``, and ``quality``, which
    compares the model with two baselines on users with a complete horizon.
    """
    warehouse = Warehouse(spark, data_dir, verify=True)
    output = OutputDirectory(spark, target, "lifetime_value_forecast")
    visits = warehouse.distinct("visits", "visit_id", "user_id", "ts", "channel")
    purchases = warehouse.distinct("purchases", "user_id", "ts", "revenue")
    examples = materialize(
        build_spending_examples(visits, purchases, early_days, horizon_days)
    )

    acquired_on = col("acquired_on")
    is_mature = acquired_on <= as_of - horizon_days * DAY
    train_df = examples.filter((acquired_on < score_from) & is_mature)
    scored_df = forecast_spending(
        train_df,
        examples.filter(acquired_on.between(score_from, as_of - early_days * DAY)),
    )
    later_revenue = when(is_mature, col("later_revenue")).alias("later_revenue")
    output_df = scored_df.select(
        "user_id", "acquired_on", "early_revenue", later_revenue, "forecast"
    )
    forecasts = output.write("forecasts", output_df)

    predictors = {
        "model": col("forecast"),
        "early_revenue": col("early_revenue"),
        "training_mean": scalar(train_df, avg("later_revenue")),
    }
    output.write("quality", compare_predictors(forecasts, "later_revenue", predictors))
    return forecasts
