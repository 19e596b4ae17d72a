"""Forecasts used as baselines for alerts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyard.functions.metrics import IS_VIEW, DistinctCount
from tallyard.functions.time import DAY, HOUR, WEEK, Period
from tallyard.models.seasonal import with_seasonal_forecast
from tallyard.operators.series import build_segment_series
from tallyard.plans.defaults import AS_OF, REPORTING_PERIOD
from tallyard.sources.warehouse import Warehouse


def hourly_views_forecast(
    spark: SparkSession,
    data_dir: str,
    since: date = REPORTING_PERIOD.first_day,
    cutoff: date = AS_OF - WEEK,
    horizon_days: int = 7,
    coverage: float = 0.9,
    segment: str = "os",
) -> DataFrame:
    """Fit a seasonal model to each segment's feed views before ``cutoff`` and forecast hourly for ``horizon_days``.

    ``actual`` is the observed count for each hour, for comparison with the prediction interval.
    """
    warehouse = Warehouse(spark, data_dir)
    scan_period = Period(since, cutoff + horizon_days * DAY)
    views = warehouse.for_shuffle("feed_actions", scan_period).filter(IS_VIEW)
    series = build_segment_series(
        views,
        warehouse.table("app_users"),
        segment,
        {"actual": DistinctCount("event_id")},
        scan_period,
        HOUR,
    )
    forecast = with_seasonal_forecast(
        series, "actual", [segment], Period(since, cutoff), coverage
    )
    return forecast.withColumnRenamed("bucket_start", "hour_start")
