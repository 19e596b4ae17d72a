"""Impact analysis for incidents detected by the alerts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, lit, when

from tallyard.functions.columns import alias_columns
from tallyard.functions.metrics import IS_PAID, VIEWS, DistinctCount
from tallyard.functions.numbers import to_money, zero_if_null
from tallyard.functions.time import Period, day_of
from tallyard.operators.controls import estimate_loss_from_controls
from tallyard.operators.counting import count_distinct_ids
from tallyard.operators.reshape import unpivot, union_all
from tallyard.plans.defaults import OUTAGE_DATE
from tallyard.session import materialize
from tallyard.sources.sinks import OutputDirectory
from tallyard.sources.warehouse import Warehouse

METRICS = ("users", "views", "messages", "revenue")
_TABLES = ("feed_actions", "message_actions", "purchases")


def outage_impact(
    spark: SparkSession,
    data_dir: str,
    incident: date = OUTAGE_DATE,
    days_before: int = 14,
    days_after: int = 7,
    target: str | None = None,
) -> DataFrame:
    """Estimate the loss from a local outage and whether it persisted, using unaffected cities as the control group.

    A city is affected if it had no feed users on the ``incident`` date but averaged at least one per day before it.
    ``days_after`` includes that date. Writes ``result``, and ``left_out`` with each table's count of rows with no city.
    """
    if min(days_before, days_after) < 1:
        raise ValueError("days_before and days_after must be positive")
    warehouse = Warehouse(spark, data_dir, verify=True)
    output = OutputDirectory(spark, target, "outage_impact")
    pre_period = Period.days_before(incident, days_before)
    post_period = Period.days_from(incident, days_after)
    city_metrics = materialize(
        _compute_daily_city_metrics(
            warehouse, Period(pre_period.start, post_period.end)
        )
    )
    null_city_counts = city_metrics.filter("city IS NULL").agg(
        *alias_columns({name: zero_if_null(F.sum(name)) for name in _TABLES})
    )
    output.write(
        "left_out",
        unpivot(
            null_city_counts, [], {name: name for name in _TABLES}, "table_name", "rows"
        ),
    )

    known_city_metrics = city_metrics.dropna(subset="city")
    users = col("users")
    was_active = F.sum(when(pre_period.touches("event_date"), users)) >= days_before
    inactive_on_incident = count_if((col("event_date") == incident) & (users > 0)) == 0
    affected_cities = (
        known_city_metrics.groupBy("city")
        .agg((was_active & inactive_on_incident).alias("is_hit"))
        .filter("is_hit")
    )
    daily = unpivot(
        known_city_metrics,
        ["city", "event_date"],
        {name: to_money(name) for name in METRICS},
        "metric",
        "value",
    )
    affected_series = affected_cities.select(
        "city", explode(lit(list(METRICS))).alias("metric")
    )
    return output.write(
        "result",
        estimate_loss_from_controls(
            daily, affected_series, "city", pre_period, post_period
        ),
    )


def _compute_daily_city_metrics(warehouse: Warehouse, period: Period) -> DataFrame:
    """Compute daily city metrics and per-table distinct row counts, pre-aggregating by user and day before the join."""
    feed, messages, orders = (
        warehouse.table(name, period).withColumn("event_date", day_of("ts"))
        for name in _TABLES
    )
    user_day_keys = ["user_id", "event_date"]
    paid_revenue = when(expr(IS_PAID), col("revenue"))
    user_day_dfs = [
        count_distinct_ids(
            feed,
            user_day_keys,
            {"feed_actions": DistinctCount("event_id"), "views": VIEWS},
        ).withColumn("users", lit(1)),
        count_distinct_ids(
            messages,
            user_day_keys,
            dict.fromkeys(["message_actions", "messages"], DistinctCount("message_id")),
        ),
        orders.distinct()
        .groupBy(*user_day_keys)
        .agg(count("*").alias("purchases"), F.sum(paid_revenue).alias("revenue")),
    ]
    with_city = union_all(user_day_dfs).join(
        warehouse.table("app_users"), "user_id", "left"
    )
    return with_city.groupBy("city", "event_date").agg(
        *alias_columns({name: F.sum(name) for name in (*METRICS, *_TABLES)})
    )
