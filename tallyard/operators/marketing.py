"""User acquisition cost, lifetime value and payback metrics.

``profiles`` has one row per user, as returned by :func:`tallyard.operators.cohorts.get_first_touch`. ``purchases``
and ``costs`` must be deduplicated. Refunds and credits count as negative amounts, null amounts count as 0,
and a null channel is treated as its own channel.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, when

from tallyard.functions.metrics import HAS_USER, IS_PAID
from tallyard.functions.numbers import (
    sum_with_zero_tolerance,
    to_money,
    money_sum,
    zero_if_null,
    positive_or_null,
    safe_divide,
)
from tallyard.functions.time import Grain, day_of, period_start, periods_between
from tallyard.operators.cohorts import max_observed_age
from tallyard.operators.joins import join_null_safe
from tallyard.operators.reshape import union_all


def compute_acquisition_cost(
    profiles: DataFrame, costs: DataFrame, grain: Grain
) -> DataFrame:
    """Compute ``new_users``, ``spend``, share of period spend and cost per new user (CAC) by period and channel.

    Channels with spend but no new users are kept, as are channels with new users but no spend.
    """
    acquisitions = profiles.select(
        period_start("first_ts", grain).alias("period_start"), "channel", "user_id"
    )
    spend = costs.select(
        period_start("spend_date", grain).alias("period_start"), "channel", "spend"
    )
    totals = (
        union_all([acquisitions, spend])
        .groupBy("period_start", "channel")
        .agg(count("user_id").alias("new_users"), money_sum("spend").alias("spend"))
    )
    period_spend = F.sum("spend").over(Window.partitionBy("period_start"))
    return totals.withColumns(
        {
            "spend_share": safe_divide("spend", period_spend),
            "cac": safe_divide("spend", "new_users"),
        }
    )


def aggregate_revenue_by_age(
    profiles: DataFrame, purchases: DataFrame, grain: Grain, horizon: int
) -> DataFrame:
    """Return each buyer's profile and ``revenue`` for every ``age`` below ``horizon`` at which they made a purchase."""
    period_revenue = (
        purchases.filter(HAS_USER)
        .groupBy("user_id", period_start("ts", grain).alias("paid_in"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    age = periods_between(period_start("first_ts", grain), "paid_in", grain)
    return (
        profiles.join(period_revenue, "user_id")
        .withColumn("age", age)
        .filter(col("age").between(0, horizon - 1))
    )


def compute_lifetime_value(
    profiles: DataFrame,
    purchases: DataFrame,
    grain: Grain,
    horizon: int,
    as_of: date,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute cumulative revenue per acquired user (``ltv``), including non-payers, by cohort and observed age."""
    cohort_keys = ["cohort", *by]
    profiles = profiles.withColumn("cohort", period_start("first_ts", grain))
    cohort_sizes = profiles.groupBy(*cohort_keys).agg(count("*").alias("cohort_size"))
    grid = _explode_ages(cohort_sizes, horizon).filter(
        col("age") <= max_observed_age(grain, horizon, as_of)
    )
    curve = _with_revenue(
        grid, aggregate_revenue_by_age(profiles, purchases, grain, horizon), cohort_keys
    )
    return curve.withColumn("ltv", safe_divide("cumulative_revenue", "cohort_size"))


def compute_payer_conversion(
    profiles: DataFrame,
    purchases: DataFrame,
    grain: Grain,
    horizon: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the number of first-time payers and the cumulative conversion rate per group and ``age``."""
    first_orders = (
        aggregate_revenue_by_age(profiles, purchases.filter(IS_PAID), grain, horizon)
        .groupBy("user_id", *by)
        .agg(F.min("age").alias("age"))
        .groupBy(*by, "age")
        .agg(count("*").alias("new_payers"))
    )
    grid = _explode_ages(profiles.groupBy(*by).agg(count("*").alias("users")), horizon)
    payers = _cumulative_sum(zero_if_null("new_payers"), by)
    return join_null_safe(grid, first_orders, [*by, "age"], "left").select(
        *by,
        "age",
        "users",
        zero_if_null("new_payers").alias("new_payers"),
        payers.alias("payers"),
        safe_divide(payers, "users").alias("conversion"),
    )


def compute_payback_curve(
    profiles: DataFrame,
    purchases: DataFrame,
    costs: DataFrame,
    grain: Grain,
    horizon: int,
) -> DataFrame:
    """Compute ``users``, ``spend``, cumulative revenue, ``ltv`` and ``roi`` per channel and ``age``.

    ``profiles`` and ``costs`` must cover the same date range.
    """
    channels = (
        union_all(
            [profiles.select("channel", "user_id"), costs.select("channel", "spend")]
        )
        .groupBy("channel")
        .agg(count("user_id").alias("users"), money_sum("spend").alias("spend"))
    )
    revenue_by_age = aggregate_revenue_by_age(profiles, purchases, grain, horizon)
    curve = _with_revenue(_explode_ages(channels, horizon), revenue_by_age, ["channel"])
    return curve.withColumns(
        {
            "ltv": safe_divide("cumulative_revenue", "users"),
            "roi": safe_divide("cumulative_revenue", positive_or_null("spend")),
        }
    )


def summarize_payback(curve: DataFrame) -> DataFrame:
    """Return each channel's final metrics and earliest break-even age from :func:`compute_payback_curve` output."""
    is_paid_back = col("cumulative_revenue") >= positive_or_null("spend")
    channels = curve.groupBy("channel", "users", "spend").agg(
        money_sum("revenue").alias("revenue"),
        F.min(when(is_paid_back, col("age"))).alias("payback_age"),
    )
    return channels.select(
        "channel",
        "users",
        "spend",
        "revenue",
        safe_divide("spend", "users").alias("cac"),
        safe_divide("revenue", "users").alias("ltv"),
        to_money(col("revenue") - col("spend")).alias("profit"),
        safe_divide("revenue", positive_or_null("spend")).alias("roi"),
        "payback_age",
    )


def compute_segment_profit(
    profiles: DataFrame,
    purchases: DataFrame,
    costs: DataFrame,
    horizon_days: int,
    by: Sequence[str],
) -> DataFrame:
    """Compare acquisition ``cost`` with ``revenue`` from users' first ``horizon_days`` days, per channel and segment.

    A channel's daily spend is allocated equally among the users it acquired that day.
    """
    channel_day_keys = ["channel", "spend_date"]
    profiles = profiles.withColumn("spend_date", day_of("first_ts"))
    revenue = aggregate_revenue_by_age(profiles, purchases, "day", horizon_days).select(
        *channel_day_keys, *by, "revenue"
    )
    acquisitions = (
        union_all([profiles.select(*channel_day_keys, *by, "user_id"), revenue])
        .groupBy(*channel_day_keys, *by)
        .agg(count("user_id").alias("users"), F.sum("revenue").alias("revenue"))
        .withColumn(
            "share",
            safe_divide(
                "users", F.sum("users").over(Window.partitionBy(*channel_day_keys))
            ),
        )
    )
    spend = costs.groupBy(*channel_day_keys).agg(F.sum("spend").alias("spend"))
    segments = (
        join_null_safe(acquisitions, spend, channel_day_keys, "left")
        .groupBy("channel", *by)
        .agg(
            F.sum("users").alias("users"),
            sum_with_zero_tolerance(col("share") * col("spend")).alias("cost"),
            money_sum("revenue").alias("revenue"),
        )
    )
    return segments.withColumns(
        {
            "profit": col("revenue") - col("cost"),
            "roi": safe_divide("revenue", positive_or_null("cost")),
        }
    )


def _explode_ages(groups: DataFrame, horizon: int) -> DataFrame:
    if horizon < 1:
        raise ValueError("the horizon must be at least one period")
    return groups.withColumn("age", explode(sequence(lit(0), lit(horizon - 1))))


def _cumulative_sum(value: Column, by: Sequence[str]) -> Column:
    return F.sum(value).over(Window.partitionBy(*by).orderBy("age"))


def _with_revenue(
    grid: DataFrame, revenue_by_age: DataFrame, by: Sequence[str]
) -> DataFrame:
    totals = revenue_by_age.groupBy(*by, "age").agg(F.sum("revenue").alias("revenue"))
    return join_null_safe(grid, totals, [*by, "age"], "left").withColumns(
        {
            "revenue": to_money("revenue"),
            "cumulative_revenue": to_money(_cumulative_sum(col("revenue"), by)),
        }
    )
