"""Lifetime value of acquired users and payback on marketing spend."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyard.functions.time import DAY, Period, day_of
from tallyard.operators import marketing
from tallyard.operators.cohorts import get_first_touch
from tallyard.operators.prepare import count_quality_issues
from tallyard.operators.reshape import union_all
from tallyard.plans.defaults import AS_OF, REPORTING_PERIOD
from tallyard.sources.schemas import TABLES
from tallyard.sources.sinks import OutputDirectory
from tallyard.sources.warehouse import Warehouse


def lifetime_value(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, horizon_weeks: int = 8
) -> DataFrame:
    """Compute cumulative revenue per acquired user by weekly cohort, channel and cohort age, including non-payers."""
    warehouse = Warehouse(spark, data_dir)
    profiles = get_first_touch(warehouse.table("visits"), ["channel"])
    curve = marketing.compute_lifetime_value(
        profiles, _read_purchases(warehouse), "week", horizon_weeks, as_of, ["channel"]
    )
    return curve.select(
        col("cohort").alias("cohort_week"),
        "channel",
        col("age").alias("age_weeks"),
        "cohort_size",
        "revenue",
        "cumulative_revenue",
        "ltv",
    )


def payer_conversion(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, horizon_days: int = 28
) -> DataFrame:
    """Compute each channel's first-purchase conversion curve for users with a complete horizon."""
    warehouse = Warehouse(spark, data_dir)
    mature_profiles = get_first_touch(warehouse.table("visits"), ["channel"]).filter(
        day_of("first_ts") <= as_of - horizon_days * DAY
    )
    curve = marketing.compute_payer_conversion(
        mature_profiles, warehouse.table("purchases"), "day", horizon_days, ["channel"]
    )
    return curve.withColumnRenamed("age", "age_days")


def marketing_payback(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    horizon_days: int = 28,
    since: date = REPORTING_PERIOD.first_day,
    target: str | None = None,
) -> DataFrame:
    """Report each channel's spend, revenue and payback day to identify the source of the app's losses.

    Includes only users and spend from dates with a complete horizon. Writes ``payback_curve`` with each channel's
    cumulative LTV and ROI by cohort age, and ``input_quality`` with counts of duplicates and null user IDs.
    """
    warehouse = Warehouse(spark, data_dir, verify=True)
    output = OutputDirectory(spark, target, "marketing_payback")
    quality_report = union_all(
        _check_input_quality(warehouse, name)
        for name in ("visits", "purchases", "ad_costs")
    )
    output.write("input_quality", quality_report)

    mature_period = _get_mature_cohort_period(since, as_of, horizon_days)
    profiles = get_first_touch(warehouse.table("visits"), ["channel"]).filter(
        mature_period.contains("first_ts")
    )
    curve = marketing.compute_payback_curve(
        profiles,
        _read_purchases(warehouse),
        _read_ad_costs(warehouse, mature_period),
        "day",
        horizon_days,
    )
    summary = marketing.summarize_payback(output.write("payback_curve", curve))
    return summary.withColumnRenamed("payback_age", "payback_day")


def loss_making_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    horizon_days: int = 28,
    since: date = REPORTING_PERIOD.first_day,
    by: Sequence[str] = ("country", "device"),
) -> DataFrame:
    """Allocate spend to acquired users to find each channel's unprofitable segments (country and device by default)."""
    warehouse = Warehouse(spark, data_dir)
    mature_period = _get_mature_cohort_period(since, as_of, horizon_days)
    profiles = get_first_touch(warehouse.table("visits"), ["channel", "device"]).filter(
        mature_period.contains("first_ts")
    )
    enriched_profiles = profiles.join(
        warehouse.table("app_users").drop("age"), "user_id", "left"
    )
    return marketing.compute_segment_profit(
        enriched_profiles,
        _read_purchases(warehouse),
        _read_ad_costs(warehouse, mature_period),
        horizon_days,
        by,
    )


def _get_mature_cohort_period(since: date, as_of: date, horizon_days: int) -> Period:
    """Return the range of acquisition dates whose first ``horizon_days`` are complete by the start of ``as_of``."""
    return Period(since, max(since, as_of - (horizon_days - 1) * DAY))


def _read_purchases(warehouse: Warehouse) -> DataFrame:
    return warehouse.distinct("purchases", "user_id", "ts", "revenue")


def _read_ad_costs(warehouse: Warehouse, period: Period) -> DataFrame:
    return warehouse.distinct(
        "ad_costs", "spend_date", "channel", "spend", where=period.touches("spend_date")
    )


def _check_input_quality(warehouse: Warehouse, name: str) -> DataFrame:
    raw_df = warehouse.table(name)
    checks = (
        {"without_user": col("user_id").isNull()} if "user_id" in raw_df.columns else {}
    )
    return count_quality_issues(raw_df, TABLES[name].identity, checks).select(
        lit(name).alias("table_name"), "*"
    )
