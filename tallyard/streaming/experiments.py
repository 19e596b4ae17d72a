"""Running totals for active shop experiments, computed from purchases that may arrive out of order."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tallyard.functions.columns import alias_columns, build_struct, rows
from tallyard.functions.metrics import IS_PAID
from tallyard.functions.numbers import money_sum, zero_if_null, safe_divide
from tallyard.functions.time import in_time_range
from tallyard.operators.joins import enrich
from tallyard.operators.reshape import union_all
from tallyard.plans.experiments.study import Study
from tallyard.session import materialize
from tallyard.sources.sinks import OutputDirectory
from tallyard.streaming.ledger import SnapshotTable
from tallyard.streaming.repeats import deduplicate_stream, start_dedup_query
from tallyard.streaming.running import for_each_batch, latest_arrivals, read_arrivals

_TOTALS_SCHEMA = (
    "experiment string, arm string, users bigint, buyers bigint, orders bigint, revenue decimal(38,2), "
    "conversion double"
)


def deduplicate_orders_and_buyers(
    purchases: DataFrame, members: DataFrame, recent_purchases: DataFrame
) -> DataFrame:
    """Return a deduplicated stream of each experiment's orders and buyers. Buyer rows have a null ``order_id``.

    Skewed buyer keys are detected in the static ``recent_purchases`` and spread across the join's tasks.
    """
    joined = enrich(
        purchases.filter(IS_PAID),
        members,
        ["user_id"],
        "inner",
        raw_facts=recent_purchases,
    )
    order = struct("order_id", "revenue")
    buyer = build_struct(order_id=lit(None), revenue=lit(None))
    eligible = joined.filter(in_time_range("ts", "first_assigned_at", "ends_at"))
    return deduplicate_stream(
        eligible.select("experiment", "arm", "user_id", rows(order, buyer))
    )


def add_purchases(
    unseen: DataFrame, batch_id: int, arm_sizes: DataFrame, output: OutputDirectory
) -> None:
    """Add this batch's new orders and buyers to the previous ``totals`` snapshot and write the result."""
    snapshots = SnapshotTable(
        unseen.sparkSession, output.path("totals"), _TOTALS_SCHEMA
    )
    keys = ["experiment", "arm"]
    is_buyer = col("order_id").isNull()
    increments = unseen.withColumns(
        {"buyers": is_buyer.cast("bigint"), "orders": (~is_buyer).cast("bigint")}
    )
    inputs = [increments, snapshots.of_batch(batch_id - 1).drop("users"), arm_sizes]
    counts = {name: zero_if_null(F.sum(name)) for name in ("users", "buyers", "orders")}
    totals = (
        union_all(inputs)
        .groupBy(*keys)
        .agg(*alias_columns(counts), money_sum("revenue").alias("revenue"))
    )
    snapshots.write(
        totals.withColumn("conversion", safe_divide("buyers", "users")), batch_id
    )


def read_current_totals(spark: SparkSession, target: str) -> DataFrame:
    """Read each arm's users, buyers, orders, revenue and conversion as of the latest batch."""
    return SnapshotTable(spark, f"{target}/totals", _TOTALS_SCHEMA).latest()


def stream_experiment_monitor(
    spark: SparkSession,
    source: str,
    data_dir: str,
    target: str,
    every: timedelta | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Maintain exact totals for every arm of the shop experiments. Members are read from ``data_dir`` at startup."""
    output = OutputDirectory(spark, target, "stream_experiment_monitor")
    members = Study.of_surface(spark, data_dir, "shop").members
    arm_sizes = materialize(
        members.groupBy("experiment", "arm").agg(count("*").alias("users"))
    )
    purchases = read_arrivals(spark, source, "purchases", max_files)
    deduplicated = deduplicate_orders_and_buyers(
        purchases, members, latest_arrivals(spark, source, "purchases")
    )
    batch_fn = partial(add_purchases, arm_sizes=arm_sizes, output=output)
    return start_dedup_query(for_each_batch(deduplicated, batch_fn), output, every)
