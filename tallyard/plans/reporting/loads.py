"""Idempotent jobs that refresh report tables by date partition. Any day can be rerun safely."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyard.functions.columns import alias_columns
from tallyard.functions.time import Period
from tallyard.operators.engagement import (
    USER_DAY_COUNTERS,
    build_dashboard_table,
    build_user_day_facts,
)
from tallyard.operators.reshape import unpivot_segments
from tallyard.plans.defaults import LOAD_DATE, REPORTING_PERIOD
from tallyard.sources.sinks import OutputDirectory
from tallyard.sources.warehouse import Warehouse


def daily_etl(
    spark: SparkSession,
    data_dir: str,
    run_date: date = LOAD_DATE,
    dimensions: Sequence[str] = ("os", "gender", "age"),
    target: str | None = None,
) -> DataFrame:
    """Extract the day before ``run_date`` from both logs, aggregate it by user attributes and load the totals.

    Overwrites that day's partition of ``daily_totals``, even if the result is empty, and returns the stored rows.
    """
    warehouse = Warehouse(spark, data_dir, verify=True)
    period = Period.days_before(run_date, 1)
    facts = build_user_day_facts(*warehouse.logs(period))
    enriched = facts.join(warehouse.table("app_users"), "user_id", "left")
    totals = (
        unpivot_segments(enriched, ["event_date", *USER_DAY_COUNTERS], dimensions)
        .groupBy("event_date", "dimension", col("segment").alias("dimension_value"))
        .agg(
            count("*").alias("users"),
            *alias_columns({name: F.sum(name) for name in USER_DAY_COUNTERS})
        )
    )
    return OutputDirectory(spark, target, "daily_etl").write_days(
        "daily_totals", totals, period.days()
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_PERIOD,
    filters: Sequence[str] = ("os", "country", "traffic_source"),
    target: str | None = None,
) -> DataFrame:
    """Rebuild the daily feed and messenger metrics for every combination of dashboard filters.

    Distinct counts are not additive across filters, so each aggregation level must be precomputed. Overwrites the
    period's date partitions of ``dashboard`` and returns the stored rows.
    """
    warehouse = Warehouse(spark, data_dir, verify=True)
    period = period.whole_days()
    feed = warehouse.for_shuffle("feed_actions", period)
    messages = warehouse.for_shuffle("message_actions", period)
    dashboard = build_dashboard_table(
        feed, messages, warehouse.table("app_users"), filters
    )
    return OutputDirectory(spark, target, "dashboard_refresh").write_days(
        "dashboard", dashboard, period.days()
    )
