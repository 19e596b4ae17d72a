"""Forecasts of hourly counts with hour-of-day and day-of-week seasonality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    floor,
    greatest,
    hour,
    least,
    lit,
    percentile,
    sqrt,
    weekday,
    when,
)

from tallyard.functions.numbers import zero_if_null, safe_divide
from tallyard.functions.time import (
    MICROSECOND,
    WEEK,
    Period,
    day_of,
    micros_between,
    time_literal,
)

# Weight of each week relative to the following week when estimating the current level.
_DECAY_FACTOR = 0.6


def with_seasonal_forecast(
    series: DataFrame,
    value_col: str,
    by: Sequence[str],
    training_period: Period,
    coverage: float = 0.9,
) -> DataFrame:
    """Return the hours after ``training_period`` with a ``forecast`` and a prediction interval (``lower``, ``upper``).

    Each series must have no gaps. The forecast is its recent level times an hourly and a weekday factor. The
    interval contains a ``coverage`` fraction of the training residuals, which scale with the square root of the
    expected value, as usual for count data. Values outside ``training_period`` are never used. All steps share
    a single shuffle by series.
    """
    ts = col("bucket_start")
    is_training = training_period.contains("bucket_start")
    observed = when(is_training, col(value_col).cast("double"))
    weeks_ago = floor(
        (micros_between(ts, time_literal(training_period.end)) - 1)
        / (WEEK // MICROSECOND)
    )
    series_window = Window.partitionBy(*by)

    def seasonal_factor(season: Column) -> Column:
        season_mean = avg(observed).over(Window.partitionBy(*by, season))
        return coalesce(
            safe_divide(season_mean, avg(observed).over(series_window)), lit(1.0)
        )

    seasonality = col("_shape")
    weight = when(is_training, F.pow(_DECAY_FACTOR, weeks_ago))
    week_window = Window.partitionBy(*by, weeks_ago)
    fitted_df = series.withColumn(
        "_shape", seasonal_factor(hour(ts)) * seasonal_factor(weekday(day_of(ts)))
    ).withColumns(
        {
            "forecast": seasonality
            * zero_if_null(
                safe_divide(
                    F.sum(weight * observed).over(series_window),
                    F.sum(weight * seasonality).over(series_window),
                )
            ),
            "_fitted": seasonality
            * zero_if_null(
                safe_divide(
                    F.sum(observed).over(week_window),
                    F.sum(seasonality).over(week_window),
                )
            ),
        }
    )
    forecast = col("forecast")
    scaled_residual = (observed - col("_fitted")) / sqrt(col("_fitted") + 1)

    def interval_bound(level: float) -> Column:
        return forecast + zero_if_null(
            percentile(scaled_residual, level).over(series_window)
        ) * sqrt(forecast + 1)

    interval_cols = {
        "lower": greatest(
            least(interval_bound((1 - coverage) / 2), forecast), lit(0.0)
        ),
        "upper": greatest(interval_bound((1 + coverage) / 2), forecast),
        "_has_history": F.sum(observed).over(series_window) > 0,
    }
    forecast_df = fitted_df.withColumns(interval_cols).filter(
        col("_has_history") & (ts >= time_literal(training_period.end))
    )
    return forecast_df.drop("_shape", "_fitted", "_has_history")
