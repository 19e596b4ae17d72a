"""Reconciliation of tracked payment events against the order table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count

from tallyard.functions.numbers import money_sum
from tallyard.functions.time import day_of
from tallyard.operators.reconciliation import reconcile
from tallyard.sources.sinks import OutputDirectory
from tallyard.sources.warehouse import Warehouse


def payment_reconciliation(
    spark: SparkSession,
    data_dir: str,
    time_limit: timedelta = timedelta(seconds=60),
    target: str | None = None,
) -> DataFrame:
    """Match payment events to orders and report the unmatched records on both sides.

    Orders without an event make funnels understate conversion; events without an order make them overstate it.
    Writes ``reconciled``, plus ``daily_status`` with daily row counts and revenue by status.
    """
    warehouse = Warehouse(spark, data_dir, verify=True)
    output = OutputDirectory(spark, target, "payment_reconciliation")
    payments = warehouse.table("shop_events").filter("event_name = 'payment'")
    reconciled = output.write(
        "reconciled", reconcile(warehouse.table("purchases"), payments, time_limit)
    )
    grouped = reconciled.groupBy(
        day_of(coalesce("order_ts", "payment_ts")).alias("event_date"), "status"
    )
    output.write(
        "daily_status",
        grouped.agg(count("*").alias("rows"), money_sum("revenue").alias("revenue")),
    )
    return reconciled
