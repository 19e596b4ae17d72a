"""Gap-filled metric time series used by reports and alerts."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, datediff, lit, when

from tallyard.functions.metrics import FEED_COUNTS, MESSENGER_COUNTS, DistinctCount
from tallyard.functions.numbers import safe_divide, relative_change
from tallyard.functions.time import Period, bucket_start, day_of, interval, time_literal
from tallyard.operators.counting import MergeableCounts, count_distinct_ids
from tallyard.operators.engagement import count_by_attributes
from tallyard.operators.grids import (
    build_bucket_grid,
    fill_gaps,
    reindex_to_grid,
    trim_to_complete_buckets,
)
from tallyard.operators.reshape import unpivot_metrics
from tallyard.session import shuffle_partitions

KEY_METRICS = ("feed_users", "messenger_users", "views", "likes", "ctr", "messages")


def build_metric_series(
    events: DataFrame,
    counts: Mapping[str, DistinctCount],
    period: Period,
    width: timedelta,
) -> DataFrame:
    """Return one row per ``bucket_start`` with a column per count, filling empty buckets with zeros.

    Only buckets fully within the period are returned, since a partial bucket would look like a drop.
    """
    trimmed_period = trim_to_complete_buckets(period, width)
    bucket_counts = count_distinct_ids(
        _assign_time_buckets(events, trimmed_period, width), ["bucket_start"], counts
    )
    return reindex_to_grid(
        build_bucket_grid(events.sparkSession, trimmed_period, width, "bucket_start"),
        bucket_counts,
    )


def build_segment_series(
    feed: DataFrame,
    users: DataFrame,
    segment: str,
    counts: Mapping[str, DistinctCount],
    period: Period,
    width: timedelta,
) -> DataFrame:
    """Build a feed series like :func:`build_metric_series` for each value of a user attribute that has events."""
    trimmed_period = trim_to_complete_buckets(period, width)
    events = _assign_time_buckets(feed, trimmed_period, width).drop("ts", "received_at")
    bucket_counts = count_by_attributes(
        events, MergeableCounts(counts, "event_id"), "bucket_start", users, [segment]
    )
    # Gap filling greatly expands sparse series, so partitions must not be coalesced based on their current size.
    repartitioned = bucket_counts.repartition(
        shuffle_partitions(feed.sparkSession), segment
    )
    first_bucket = time_literal(trimmed_period.start)
    last_bucket = time_literal(trimmed_period.end - width)
    return fill_gaps(
        repartitioned,
        [segment],
        "bucket_start",
        interval(width),
        first_bucket,
        last_bucket,
    )


def build_key_metric_series(
    feed: DataFrame,
    messages: DataFrame,
    period: Period,
    width: timedelta,
    metrics: Sequence[str] = KEY_METRICS,
) -> DataFrame:
    """Return the key product metrics in long format: ``bucket_start``, ``metric`` and ``value``."""
    feed_series = build_metric_series(feed, FEED_COUNTS, period, width)
    messenger_series = build_metric_series(messages, MESSENGER_COUNTS, period, width)
    wide_df = feed_series.join(messenger_series, "bucket_start").withColumns(
        {
            "feed_users": col("users"),
            "messenger_users": col("senders"),
            "ctr": safe_divide("likes", "views"),
        }
    )
    return unpivot_metrics(wide_df, ["bucket_start"], metrics)


def summarize_metrics(
    daily: DataFrame, day: date, by: Sequence[str] = ("metric",)
) -> DataFrame:
    """Compare a day's ``value`` with the previous day, the same day a week earlier and the prior seven-day mean."""
    days_ago = datediff(lit(day), day_of("bucket_start"))
    summary = daily.groupBy(*by).agg(
        F.max(when(days_ago == 0, col("value"))).alias("value"),
        F.max(when(days_ago == 1, col("value"))).alias("day_before"),
        F.max(when(days_ago == 7, col("value"))).alias("week_before"),
        avg(when(days_ago.between(1, 7), col("value"))).alias("week_mean"),
    )
    return summary.withColumns(
        {
            "day_change": relative_change("value", "day_before"),
            "week_change": relative_change("value", "week_before"),
            "mean_change": relative_change("value", "week_mean"),
        }
    )


def _assign_time_buckets(
    events: DataFrame, period: Period, width: timedelta
) -> DataFrame:
    return events.filter(period.contains("ts")).withColumn(
        "bucket_start", bucket_start("ts", width)
    )
