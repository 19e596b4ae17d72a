"""Root cause analysis for anomalous hours."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    explode,
    sequence,
    when,
)

from tallyard.functions.metrics import IS_VIEW, VIEWS
from tallyard.functions.time import DAY, HOUR, Period, bucket_start, interval
from tallyard.operators.anomalies import compare_to_previous_days
from tallyard.operators.engagement import with_user_attributes
from tallyard.operators.reshape import unpivot_segments, top_k
from tallyard.operators.series import build_metric_series
from tallyard.plans.defaults import COMPARABLE_PERIOD
from tallyard.session import materialize
from tallyard.sources.warehouse import Warehouse


def anomaly_drill_down(
    spark: SparkSession,
    data_dir: str,
    search: Period = COMPARABLE_PERIOD,
    baseline_days: int = 7,
    hours: int = 10,
    segments: int = 3,
    attributes: Sequence[str] = ("os", "city"),
) -> DataFrame:
    """Find the hours with the largest changes in feed views, and the posts and user segments that contributed most.

    Changes are measured against the mean of the same hour on the preceding days. A first pass finds the
    anomalous hours; only the rows for those hours and their baselines are then broken down by segment.
    """
    warehouse = Warehouse(spark, data_dir)
    scan_period = search.with_history(baseline_days * DAY)
    views = warehouse.table("feed_actions", scan_period).filter(IS_VIEW)
    totals = compare_to_previous_days(
        build_metric_series(views, {"count": VIEWS}, scan_period, HOUR),
        "bucket_start",
        baseline_days,
    )
    anomalous_hours = materialize(
        totals.filter(search.contains("bucket_start"))
        .orderBy(F.abs("change").desc(), "bucket_start")
        .limit(hours)
        .select("bucket_start", col("change").alias("total_change"))
    )

    hour = col("bucket_start")
    comparison_hours = sequence(
        hour - interval(baseline_days * DAY), hour, interval(DAY)
    )
    required_hours = anomalous_hours.select(
        explode(comparison_hours).alias("bucket_start")
    )
    bucketed_views = views.select(
        "event_id", "user_id", "post_id", bucket_start("ts", HOUR).alias("bucket_start")
    )
    filtered_views = bucketed_views.join(
        broadcast(required_hours), "bucket_start", "semi"
    )
    enriched_views = with_user_attributes(
        filtered_views, warehouse.table("app_users"), attributes
    ).distinct()
    segment_keys = ["dimension", "segment"]
    long_df = unpivot_segments(
        enriched_views, ["bucket_start"], ["post_id", *attributes]
    )
    counts = long_df.groupBy(*segment_keys, "bucket_start").count()
    segment_changes = compare_to_previous_days(
        counts, "bucket_start", baseline_days, segment_keys
    )
    anomaly_changes = segment_changes.join(broadcast(anomalous_hours), "bucket_start")

    contribution = when(col("total_change") >= 0, col("change")).otherwise(
        -col("change")
    )
    return top_k(
        anomaly_changes,
        segments,
        [contribution.desc(), asc_nulls_last("segment")],
        ["bucket_start", "dimension"],
    ).select(
        hour.alias("hour_start"),
        "dimension",
        "position",
        "segment",
        col("count").alias("views"),
        "change",
        "total_change",
    )
