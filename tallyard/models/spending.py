"""Revenue forecasts for new users, based on their activity in the first days after acquisition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, log, log1p, when

from tallyard.functions.metrics import IS_PAID
from tallyard.functions.numbers import to_money, zero_if_null, safe_divide
from tallyard.models.classifier import train_classifier, with_probability
from tallyard.operators.cohorts import aggregate_activity_by_age
from tallyard.operators.joins import scalar
from tallyard.operators.marketing import aggregate_revenue_by_age

_NUMERIC_FEATURES = (
    "log_visits",
    "log_visit_days",
    "last_visit_week",
    "log_early_revenue",
)
_CATEGORICAL_FEATURES = ("channel",)
_MAX_PROBABILITY = 1 - 1e-6


def build_spending_examples(
    visits: DataFrame, purchases: DataFrame, early_days: int, horizon_days: int
) -> DataFrame:
    """Return one row per user with ``acquired_on``, the features and ``early_revenue`` of their first ``early_days``,
    and the ``later_revenue`` from then until the horizon. Both inputs must be deduplicated.
    """
    user_features = (
        aggregate_activity_by_age(visits, "day", _CATEGORICAL_FEATURES)
        .filter(col("age") < early_days)
        .groupBy("user_id", col("cohort").alias("acquired_on"), *_CATEGORICAL_FEATURES)
        .agg(
            log(F.sum("events")).alias("log_visits"),
            log(count("*")).alias("log_visit_days"),
            (F.max("age") / 7).alias("last_visit_week"),
        )
    )
    acquisition_dates = user_features.select(
        "user_id", col("acquired_on").alias("first_ts")
    )
    is_early = col("age") < early_days
    user_revenue = (
        aggregate_revenue_by_age(
            acquisition_dates, purchases.filter(IS_PAID), "day", horizon_days
        )
        .groupBy("user_id")
        .agg(
            F.sum(when(is_early, col("revenue"))).alias("early_revenue"),
            F.sum(when(~is_early, col("revenue"))).alias("later_revenue"),
        )
    )
    revenue_cols = {name: to_money(name) for name in ("early_revenue", "later_revenue")}
    examples = user_features.join(user_revenue, "user_id", "left").withColumns(
        revenue_cols
    )
    return examples.withColumn("log_early_revenue", log1p("early_revenue"))


def forecast_spending(train_df: DataFrame, examples: DataFrame) -> DataFrame:
    """Add the expected ``later_revenue`` as ``forecast``.

    Revenue is too long-tailed to fit directly. Instead, a classifier predicts the probability of a later
    purchase, which is converted to the implied Poisson order rate. The rate is then scaled so that the
    forecasts for the training users sum to their actual revenue.
    """
    model = train_classifier(
        train_df.withColumn("buys", col("later_revenue") > 0),
        "buys",
        _NUMERIC_FEATURES,
        _CATEGORICAL_FEATURES,
    )
    order_rate = -log1p(-least("chance", lit(_MAX_PROBABILITY)))
    revenue_per_order = scalar(
        with_probability(model, train_df, "chance"),
        safe_divide(F.sum("later_revenue"), F.sum(order_rate)),
    )
    scored_df = with_probability(model, examples, "chance")
    return scored_df.withColumn(
        "forecast", order_rate * zero_if_null(revenue_per_order)
    ).drop("chance")
