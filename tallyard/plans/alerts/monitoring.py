"""Time series, hourly anomaly detection and alerts for the key metrics."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyard.functions.metrics import FEED_COUNTS
from tallyard.functions.numbers import safe_divide
from tallyard.functions.time import DAY, HOUR, WEEK, Period, floor_time
from tallyard.operators import anomalies
from tallyard.operators.anomalies import FENCE_FACTOR, INCIDENT_HISTORY, LOOKBACK
from tallyard.operators.messages import build_alert_messages
from tallyard.operators.reshape import unpivot, unpivot_metrics
from tallyard.operators.series import build_key_metric_series, build_segment_series
from tallyard.plans.defaults import DASHBOARD_URL, REPORTING_PERIOD, TEAM_CHAT
from tallyard.sources.outbox import queue_messages, read_outbox
from tallyard.sources.sinks import OutputDirectory
from tallyard.sources.warehouse import Warehouse


def metric_alerts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORTING_PERIOD.end,
    since: datetime = REPORTING_PERIOD.start,
    watch: timedelta | None = None,
    chat: str = TEAM_CHAT,
    dashboard_url: str = DASHBOARD_URL,
    outbox: str | None = None,
) -> DataFrame:
    """Queue one alert with a dashboard link per run of anomalous hours in a key metric, and return the chat's alerts.

    Only hours that are complete at ``as_of`` are evaluated, each against the preceding 24, going back to
    ``since``, the start of the logs. Frequently scheduled jobs should set ``watch`` to the trailing window to evaluate,
    so that only that window and its history are read. Reruns are idempotent and never duplicate an alert.
    """
    warehouse = Warehouse(spark, data_dir, verify=True)
    by = ["metric"]
    alert_period = Period(
        max(since, floor_time(as_of - watch, HOUR)) if watch else since, as_of
    )
    scan_period = Period(
        max(since, alert_period.start - INCIDENT_HISTORY * HOUR), as_of
    )
    series = build_key_metric_series(*warehouse.logs(scan_period), scan_period, HOUR)
    incidents = anomalies.detect_incidents(
        anomalies.with_iqr_fences(series, by), by
    ).filter(alert_period.contains("bucket_start"))

    outbox = outbox or OutputDirectory(spark, None, "metric_alerts").path("outbox")
    alerts = build_alert_messages(incidents, chat, dashboard_url)
    queue_messages(alerts, outbox)
    queued_messages = read_outbox(alerts, outbox)
    return queued_messages.filter(
        (col("kind") == "alert") & (col("chat") == chat)
    ).select(
        "metric",
        col("bucket_start").alias("hour_start"),
        "value",
        "lower",
        "upper",
        "deviation",
        "message_id",
        "link",
        "message",
    )


def seasonal_anomalies(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_PERIOD,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the hours whose counts differ sharply from the same hour both a day and a week earlier.

    Daily seasonality widens the IQR fences used by :func:`metric_alerts`; this rule also detects drops within them.
    """
    logs = Warehouse(spark, data_dir).logs(period)
    series = build_key_metric_series(
        *logs, period, HOUR, ["feed_users", "views", "likes", "messages"]
    )
    counts = series.select("metric", "bucket_start", col("value").cast("bigint"))
    flagged = anomalies.detect_seasonal_anomalies(
        counts, ["metric"], {"day": DAY // HOUR, "week": WEEK // HOUR}, threshold
    )
    return flagged.withColumnRenamed("bucket_start", "hour_start")


def segment_metric_series(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_PERIOD,
    width: timedelta = timedelta(minutes=15),
    segment: str = "os",
) -> DataFrame:
    """Build gap-filled series of feed users, views, likes and CTR (likes per view) for each user segment."""
    wide_df = build_feed_series(
        Warehouse(spark, data_dir), period, width, segment
    ).withColumn("ctr", safe_divide("likes", "views"))
    return unpivot_metrics(
        wide_df, [segment, "bucket_start"], ["users", "views", "likes", "ctr"]
    )


def segment_iqr_anomalies(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_PERIOD,
    segment: str = "city",
    lookback: int = LOOKBACK,
    factor: float = FENCE_FACTOR,
) -> DataFrame:
    """Detect hourly anomalies in each segment's users and views, to catch local incidents that the totals would mask.

    Hours whose history has zero IQR are skipped: in a small segment, any activity at all would be flagged.
    """
    wide_df = build_feed_series(Warehouse(spark, data_dir), period, HOUR, segment)
    series = unpivot(
        wide_df,
        [segment, "bucket_start"],
        {"users": "users", "views": "views"},
        "metric",
        "value",
    )
    with_fences = anomalies.with_iqr_fences(
        series, [segment, "metric"], lookback, factor
    )
    return with_fences.filter(
        col("side").isNotNull() & (col("lower") < col("upper"))
    ).select(
        segment,
        "metric",
        col("bucket_start").alias("hour_start"),
        "value",
        "lower",
        "upper",
        "side",
    )


def build_feed_series(
    warehouse: Warehouse, period: Period, width: timedelta, segment: str
) -> DataFrame:
    """Count feed ``users``, ``views`` and ``likes`` per user attribute value and ``bucket_start``."""
    feed = warehouse.for_shuffle("feed_actions", period)
    users = warehouse.table("app_users")
    return build_segment_series(feed, users, segment, FEED_COUNTS, period, width)
