"""Anomaly detection for metric time series.

A ``series`` has one ``value`` per ``by`` group and ``bucket_start``, with no gaps, as produced by
:mod:`tallyard.operators.series`. The length of each series depends on the time range, not the event volume.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    floor,
    forall,
    get,
    lit,
    sequence,
    size,
    sort_array,
    when,
)

from tallyard.functions.numbers import FLOAT_TOLERANCE, zero_if_null, relative_change
from tallyard.functions.time import DAY, interval

LOOKBACK = 24
FENCE_FACTOR = 3.0
# The previous bucket must be evaluated too, to tell whether a bucket starts an incident or continues one.
INCIDENT_HISTORY = LOOKBACK + 1


def with_iqr_fences(
    series: DataFrame,
    by: Sequence[str],
    lookback: int = LOOKBACK,
    factor: float = FENCE_FACTOR,
) -> DataFrame:
    """Flag outliers using Tukey's fences over the previous ``lookback`` values, all of which must be present.

    Adds the ``lower`` and ``upper`` fences, the relative ``deviation`` from the rolling median, and ``side``,
    which is ``high`` or ``low`` for values strictly outside the fences and null otherwise.
    """
    previous_values = collect_list(col("value").cast("double")).over(
        _time_ordered_window(by).rowsBetween(-lookback, -1)
    )
    history = col("_history")

    def quartile(level: float) -> Column:
        index, fraction = divmod(level * (lookback - 1), 1)
        lower_value = get(history, int(index))
        upper_value = get(history, min(int(index) + 1, lookback - 1))
        return when(
            size(history) == lookback,
            lower_value + (upper_value - lower_value) * fraction,
        )

    q1 = col("_q1")
    q3 = col("_q3")
    value = col("value")
    # Allow for floating-point error so that a ratio exactly on a fence is not flagged.
    tolerance = when(value != floor(value), FLOAT_TOLERANCE * F.abs(value)).otherwise(
        FLOAT_TOLERANCE
    )
    return (
        series.withColumn("_history", sort_array(previous_values))
        .withColumns(
            {
                "_q1": quartile(0.25),
                "_q3": quartile(0.75),
                "deviation": relative_change(value, quartile(0.5)),
            }
        )
        .withColumns(
            {"lower": q1 - factor * (q3 - q1), "upper": q3 + factor * (q3 - q1)}
        )
        .withColumn(
            "side",
            when(value > col("upper") + tolerance, "high").when(
                value < col("lower") - tolerance, "low"
            ),
        )
        .drop("_history", "_q1", "_q3")
    )


def detect_incidents(flagged_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the first bucket of each run of consecutive anomalous buckets (those with a non-null ``side``)."""
    is_incident_start = (
        col("side").isNotNull() & F.lag("side").over(_time_ordered_window(by)).isNull()
    )
    return (
        flagged_df.withColumn("_opens_run", is_incident_start)
        .filter("_opens_run")
        .drop("_opens_run")
    )


def detect_seasonal_anomalies(
    series: DataFrame,
    by: Sequence[str],
    seasonal_lags: Mapping[str, int],
    threshold: float,
) -> DataFrame:
    """Return the buckets whose relative change exceeds ``threshold`` in the same direction at every seasonal lag.

    ``seasonal_lags`` maps names to lags in buckets, such as ``{"day": 24}``; each adds ``<name>_before`` and
    ``<name>_change``. A bucket is skipped if any of its lagged values is 0 or missing.
    """
    lagged_df = series.withColumns(
        {
            f"{name}_before": F.lag("value", lag).over(_time_ordered_window(by))
            for name, lag in seasonal_lags.items()
        }
    ).withColumns(
        {
            f"{name}_change": relative_change("value", f"{name}_before")
            for name in seasonal_lags
        }
    )
    changes = array(*[f"{name}_change" for name in seasonal_lags])
    side = when(forall(changes, lambda change: change > threshold), "high").when(
        forall(changes, lambda change: change < -threshold), "low"
    )
    return lagged_df.withColumn("side", side).filter(col("side").isNotNull())


def compare_to_previous_days(
    counts: DataFrame, time_col: str, days: int, by: Sequence[str] = ()
) -> DataFrame:
    """Each ``count`` with its ``change`` from the mean at the same time of the preceding ``days``.

    The counts may be sparse: a missing one is 0, and a row appears wherever any of those days has one.
    Equal changes are equal doubles, because each is a single division of whole numbers.
    """
    is_current_day = col("_days_on") == 0
    shifted_time = (
        col(time_col).cast("timestamp_ntz") + interval(DAY) * col("_days_on")
    ).cast(counts.schema[time_col].dataType)
    return (
        counts.withColumn("_days_on", explode(sequence(lit(0), lit(days))))
        .groupBy(*by, shifted_time.alias(time_col))
        .agg(
            zero_if_null(F.sum(when(is_current_day, col("count")))).alias("count"),
            (
                F.sum(col("count") * when(is_current_day, days).otherwise(-1)) / days
            ).alias("change"),
        )
    )


def _time_ordered_window(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*by).orderBy("bucket_start")
