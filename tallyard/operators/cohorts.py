"""Cohort analysis: group users by acquisition period and source, and track their activity by age.

A user's ``cohort`` is the first date of the calendar period of their first activity, and ``age`` counts
calendar periods since then.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    first,
    least,
    lit,
    struct,
    when,
)

from tallyard.functions.metrics import HAS_USER
from tallyard.functions.numbers import safe_divide
from tallyard.functions.time import DAY, Grain, period_start, periods_between
from tallyard.operators.grids import fill_gaps

# Break timestamp ties by visit id so that the first visit never depends on row order.
VISIT_ORDER = ("ts", "visit_id")


def get_first_touch(visits: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Return one row per user with ``first_visit_id``, ``first_ts`` and the attributes of their first visit."""
    first_visits = (
        visits.filter(HAS_USER)
        .groupBy("user_id")
        .agg(F.min(struct(*VISIT_ORDER, *attributes)).alias("first"))
    )
    return first_visits.select(
        "user_id",
        col("first.visit_id").alias("first_visit_id"),
        col("first.ts").alias("first_ts"),
        *[col("first")[name].alias(name) for name in attributes],
    )


def aggregate_activity_by_age(
    events: DataFrame, grain: Grain, attributes: Sequence[str] = ()
) -> DataFrame:
    """Return one row per user and active period, with ``cohort``, ``age`` and the number of ``events``.

    When the input is a visit log, ``attributes`` are taken from each user's first visit.
    """
    earliest = F.min(struct(*VISIT_ORDER, *attributes)) if attributes else F.min("ts")
    user_periods = (
        events.filter(HAS_USER)
        .groupBy("user_id", period_start("ts", grain).alias("period_start"))
        .agg(earliest.alias("first"), count("*").alias("events"))
    )
    user_window = Window.partitionBy("user_id")
    cohort = F.min("period_start").over(user_window)
    return user_periods.select(
        "user_id",
        cohort.alias("cohort"),
        periods_between(cohort, "period_start", grain).alias("age"),
        "events",
        *[F.min("first").over(user_window)[name].alias(name) for name in attributes],
    )


def max_observed_age(grain: Grain, horizon: int, as_of: date) -> Column:
    """Return the maximum age of a row's ``cohort`` that is below ``horizon`` and starts before ``as_of``."""
    return least(
        lit(horizon - 1),
        periods_between("cohort", period_start(lit(as_of - DAY), grain), grain),
    )


def compute_retention(
    activity: DataFrame, grain: Grain, horizon: int, as_of: date, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the share of each cohort that is active at each age below ``horizon``.

    ``activity`` is the output of :func:`aggregate_activity_by_age`. Periods that have started but have no
    activity get a retention of 0; periods that have not started are omitted.
    ``pooled_retention`` includes only cohorts that reach the horizon, so every age is based on the same users.
    """
    max_age = max_observed_age(grain, horizon, as_of)
    cohort_keys = ["cohort", *by]
    counts = (
        activity.filter(col("age") <= max_age)
        .groupBy(*cohort_keys, "age")
        .agg(count("*").alias("active_users"))
    )
    filled_counts = fill_gaps(counts, cohort_keys, "age", lit(1), last=max_age).select(
        *cohort_keys,
        "age",
        first("active_users")
        .over(Window.partitionBy(*cohort_keys).orderBy("age"))
        .alias("cohort_size"),
        "active_users",
    )

    def pooled_sum(column: str) -> Column:
        return F.sum(when(max_age == horizon - 1, col(column))).over(
            Window.partitionBy(*by, "age")
        )

    return filled_counts.withColumns(
        {
            "retention": safe_divide("active_users", "cohort_size"),
            "pooled_retention": safe_divide(
                pooled_sum("active_users"), pooled_sum("cohort_size")
            ),
        }
    )


def compute_traffic_quality(
    visits: DataFrame, horizon_days: int, as_of: date, source: str = "channel"
) -> DataFrame:
    """Compute the return rate and visits per user over users' first ``horizon_days``, for each
    acquisition source and for all other sources combined.

    Only users whose first ``horizon_days`` have elapsed by ``as_of`` are included. ``visits`` must be deduplicated.
    """
    is_mature_cohort = col("cohort") <= as_of - horizon_days * DAY
    per_user = (
        aggregate_activity_by_age(visits, "day", [source])
        .filter(is_mature_cohort & (col("age") < horizon_days))
        .groupBy("user_id", source)
        .agg(F.sum("events").alias("visits"), bool_or(col("age") > 0).alias("returned"))
    )
    per_source = per_user.groupBy(source).agg(
        count("*").alias("users"),
        count_if("returned").alias("returned_users"),
        F.sum("visits").alias("visits"),
    )

    # The unpartitioned window is safe because there is only one row per source.
    def sum_other_sources(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy()) - col(column)

    return per_source.select(
        source,
        "users",
        "returned_users",
        safe_divide("returned_users", "users").alias("return_rate"),
        safe_divide("visits", "users").alias("visits_per_user"),
        safe_divide(
            sum_other_sources("returned_users"), sum_other_sources("users")
        ).alias("other_return_rate"),
        safe_divide(sum_other_sources("visits"), sum_other_sources("users")).alias(
            "other_visits_per_user"
        ),
    )
