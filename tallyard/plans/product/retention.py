"""User retention by cohort."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string

from tallyard.functions.time import DAY, Period, time_literal
from tallyard.operators import cohorts
from tallyard.plans.defaults import AS_OF, REPORTING_PERIOD
from tallyard.sources.sinks import OutputDirectory
from tallyard.sources.warehouse import Warehouse


def retention_by_source(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_PERIOD,
    horizon_days: int = 28,
    target: str | None = None,
) -> DataFrame:
    """Compare daily feed retention between users from paid and organic traffic.

    A user's cohort is their first active date in the period. Writes ``retention`` for dashboards.
    """
    warehouse = Warehouse(spark, data_dir, verify=True)
    activity = cohorts.aggregate_activity_by_age(
        warehouse.table("feed_actions", period), "day"
    )
    enriched_activity = activity.join(
        warehouse.table("app_users").select("user_id", "traffic_source"),
        "user_id",
        "left",
    )
    retention = cohorts.compute_retention(
        enriched_activity,
        "day",
        horizon_days,
        period.last_day + DAY,
        ["traffic_source"],
    )
    daily_retention = retention.withColumnsRenamed(
        {"cohort": "cohort_date", "age": "age_days"}
    )
    return OutputDirectory(spark, target, "retention_by_source").write(
        "retention", daily_retention
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, weeks: int = 6
) -> DataFrame:
    """Build the shop's weekly retention triangle by cohort and first device. Future weeks are null."""
    visits = (
        Warehouse(spark, data_dir)
        .table("visits")
        .filter(col("ts") < time_literal(as_of))
    )
    retention = cohorts.compute_retention(
        cohorts.aggregate_activity_by_age(visits, "week", ["device"]),
        "week",
        weeks + 1,
        as_of,
        ["device"],
    )
    return (
        retention.withColumn("week", format_string("week_%d", "age"))
        .groupBy(col("cohort").alias("cohort_week"), "device", "cohort_size")
        .pivot("week", [f"week_{age}" for age in range(1, weeks + 1)])
        .max("retention")
    )
