"""Training examples for predicting churn among active users."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
)

from tallyard.functions.time import DAY, Period

FEATURES = (
    "log_active_days",
    "weeks_since_seen",
    "log_earlier_days",
    "log_messenger_days",
    "log_account_age",
)


def example_period(cutoff: date, window_days: int) -> Period:
    """Return the period needed for examples at a cutoff: two feature windows before it and one label window after."""
    return Period(cutoff - 2 * window_days * DAY, cutoff + window_days * DAY)


def build_churn_examples(
    user_days: DataFrame, users: DataFrame, cutoffs: list[date], window_days: int
) -> DataFrame:
    """Build one example per ``cutoff`` and user with feed activity in the preceding window.

    ``user_days`` is the daily :func:`tallyard.operators.audience.presence` in the ``feed`` and the
    ``messenger``. ``churned`` means no feed activity in the window that starts at the cutoff. ``FEATURES``
    and ``active_days`` only use data from before the cutoff.
    """
    days_ago = datediff("cutoff", "period_start")
    in_feed = col("feed")
    in_recent_window = days_ago.between(1, window_days)
    in_earlier_window = days_ago.between(window_days + 1, 2 * window_days)
    active_users = (
        user_days.withColumn("cutoff", explode(lit(cutoffs)))
        .groupBy("user_id", "cutoff")
        .agg(
            count_if(in_feed & in_recent_window).alias("active_days"),
            (count_if(in_feed & days_ago.between(1 - window_days, 0)) == 0).alias(
                "churned"
            ),
            (F.min(when(in_recent_window, days_ago)) / 7).alias("weeks_since_seen"),
            log1p(count_if(in_feed & in_earlier_window)).alias("log_earlier_days"),
            log1p(count_if(col("messenger") & in_recent_window)).alias(
                "log_messenger_days"
            ),
        )
        .filter(col("active_days") > 0)
    )
    # New accounts have had fewer days to be active. A null account age defaults to the cap of two windows.
    account_age = greatest(
        least(datediff("cutoff", "signed_up_at"), lit(2 * window_days)), lit(1)
    )
    return active_users.join(users, "user_id", "left").select(
        *active_users.columns,
        log("active_days").alias("log_active_days"),
        log(account_age).alias("log_account_age")
    )
