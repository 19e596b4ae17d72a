"""User acquisition and cost by channel. Users are attributed to the channel of their first visit."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct, lit, when

from tallyard.functions.metrics import HAS_USER, IS_PAID
from tallyard.functions.numbers import safe_divide
from tallyard.functions.time import Grain, period_start, seconds_between
from tallyard.operators import attribution, marketing
from tallyard.operators.cohorts import get_first_touch, compute_traffic_quality
from tallyard.operators.joins import enrich, join_null_safe
from tallyard.operators.quantiles import compute_quantiles
from tallyard.operators.significance import chi_square
from tallyard.plans.defaults import AS_OF
from tallyard.session import materialize
from tallyard.sources.warehouse import Warehouse


def first_touch_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop user's first visit, cohort, acquisition channel and whether they ever paid."""
    warehouse = Warehouse(spark, data_dir)
    payers = (
        warehouse.table("purchases")
        .filter(IS_PAID)
        .select("user_id", lit(True).alias("paid"))
        .distinct()
    )
    return (
        get_first_touch(warehouse.table("visits"), ["channel", "device"])
        .join(warehouse.table("app_users"), "user_id", "left")
        .join(payers, "user_id", "left")
        .select(
            "user_id",
            "first_visit_id",
            "first_ts",
            period_start("first_ts", "week").alias("cohort_week"),
            "channel",
            "device",
            "country",
            col("paid").isNotNull().alias("is_payer"),
        )
    )


def acquisition_cost(
    spark: SparkSession, data_dir: str, grain: Grain = "week"
) -> DataFrame:
    """Compute marketing spend, share of spend and customer acquisition cost (CAC) per period and channel."""
    warehouse = Warehouse(spark, data_dir)
    profiles = get_first_touch(warehouse.table("visits"), ["channel"])
    costs = warehouse.distinct("ad_costs", "spend_date", "channel", "spend")
    return marketing.compute_acquisition_cost(profiles, costs, grain).withColumnRenamed(
        "period_start", f"{grain}_start"
    )


def ad_traffic_quality(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, horizon_days: int = 14
) -> DataFrame:
    """Compare each channel with all others on how often its users return in their first ``horizon_days``."""
    visits = Warehouse(spark, data_dir).distinct(
        "visits", "visit_id", "user_id", "ts", "channel"
    )
    return compute_traffic_quality(visits, horizon_days, as_of)


def visit_activity_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly visit frequency and duration by acquisition channel.

    Visits with a null end time, or that end before they start, are counted but have a null duration.
    """
    visits = Warehouse(spark, data_dir).table("visits").filter(HAS_USER)
    duration = when(col("ended_at") >= col("ts"), seconds_between("ts", "ended_at"))
    week = period_start("ts", "week")
    visit_durations = visits.select(
        "visit_id", "user_id", week.alias("week_start"), duration.alias("length_s")
    )
    channels = get_first_touch(visits, ["channel"]).select("user_id", "channel")
    attributed_visits = materialize(
        enrich(
            visit_durations.distinct().drop("visit_id"),
            channels,
            ["user_id"],
            "inner",
            raw_facts=visit_durations,
        )
    )

    group_cols = ["week_start", "channel"]
    totals = attributed_visits.groupBy(*group_cols).agg(
        count_distinct("user_id").alias("users"),
        count("*").alias("visits"),
        safe_divide(count("*"), count_distinct("user_id")).alias("visits_per_user"),
        count("length_s").alias("timed_visits"),
        avg("length_s").alias("mean_length_s"),
    )
    return join_null_safe(
        totals,
        compute_quantiles(
            attributed_visits, "length_s", {"median_length_s": 0.5}, group_cols
        ),
        group_cols,
        "left",
    )


def channel_device_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between first-touch channel and device for each country."""
    warehouse = Warehouse(spark, data_dir)
    profiles = get_first_touch(warehouse.table("visits"), ["channel", "device"]).dropna(
        subset=["channel", "device"]
    )
    enriched_profiles = profiles.join(warehouse.table("app_users"), "user_id", "left")
    return chi_square(
        enriched_profiles, "channel", "device", ["country"]
    ).withColumnRenamed("n", "users")


def channel_removal_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute first purchases to channels by removal effect: the drop in conversion without each channel.

    Unlike first-touch attribution, this also credits channels that re-engage users before they buy.
    """
    warehouse = Warehouse(spark, data_dir)
    transitions = attribution.count_channel_transitions(
        warehouse.table("visits"), warehouse.table("purchases")
    )
    return attribution.removal_effects(transitions)
