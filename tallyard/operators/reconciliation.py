"""Reconcile payment events reported by the app with orders recorded by the shop."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    call_function,
    col,
    desc,
    explode,
    lag,
    last,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tallyard.functions.columns import build_struct
from tallyard.functions.metrics import HAS_USER
from tallyard.functions.time import EPOCH, MICROSECOND, micros_between, time_literal
from tallyard.operators.reshape import union_all
from tallyard.session import materialize

# Width of the time buckets that partition each user's rows, as a multiple of the time limit.
_TIME_LIMITS_PER_BUCKET = 32


def reconcile(
    orders: DataFrame, payments: DataFrame, time_limit: timedelta
) -> DataFrame:
    """Match orders to payments, returning each once with status ``paired``, ``order_only`` or ``payment_only``.

    A user's order and payment match if they are mutual nearest neighbors within ``time_limit``; ties go to the
    lowest ID. Duplicate rows are dropped, and payments are deduplicated by user and timestamp, keeping the lowest ID.
    """
    orders = materialize(
        orders.select("order_id", "user_id", "ts", "revenue").distinct()
    )
    anonymous_key = when(col("user_id").isNull(), col("event_id")).alias("anonymous")
    payments = materialize(
        payments.groupBy("user_id", "ts", anonymous_key).agg(
            F.min("event_id").alias("event_id")
        )
    )
    timeline = union_all([orders, payments]).filter(HAS_USER).groupBy("user_id", "ts")
    timeline = timeline.agg(
        F.min("order_id").alias("order_id"), F.min("event_id").alias("event_id")
    )
    pairs = materialize(_match_mutual_nearest(timeline, time_limit // MICROSECOND))

    status = when(col("order_id").isNull(), "payment_only").when(
        col("event_id").isNull(), "order_only"
    )
    result_parts = [
        orders.withColumnRenamed("ts", "order_ts").join(pairs, "order_id", "left"),
        payments.withColumnRenamed("ts", "payment_ts").join(pairs, "event_id", "anti"),
    ]
    reconciled = union_all(result_parts).withColumn(
        "status", status.otherwise("paired")
    )
    return reconciled.select(
        "order_id", "event_id", "status", "user_id", "order_ts", "payment_ts", "revenue"
    )


def _match_mutual_nearest(timeline: DataFrame, limit_micros: int) -> DataFrame:
    """Find mutually nearest order-payment pairs, given one row per user and timestamp.

    Windows over time buckets avoid enumerating candidate pairs or sending all of a user's rows to one task.
    Only rows within twice the time limit of an order can affect its match, so buckets overlap by that much.
    """
    epoch_micros = micros_between(time_literal(EPOCH), "ts")

    def get_bucket(micros: Column) -> Column:
        return call_function(
            "div", micros, lit(_TIME_LIMITS_PER_BUCKET * max(limit_micros, 1))
        )

    buckets = sequence(
        get_bucket(epoch_micros - 2 * limit_micros),
        get_bucket(epoch_micros + 2 * limit_micros),
    )
    bucket_window = Window.partitionBy("user_id", "stretch")
    asc_window = bucket_window.orderBy("ts")
    desc_window = bucket_window.orderBy(desc("ts"))

    def find_nearest(id_col: str) -> Column:
        record = when(col(id_col).isNotNull(), build_struct(id=id_col, ts="ts"))
        candidates = []
        for window in (asc_window, desc_window):
            neighbor = last(record, ignorenulls=True).over(window)
            distance = F.abs(micros_between("ts", neighbor["ts"]))
            candidates.append(
                when(
                    distance <= limit_micros,
                    build_struct(
                        distance=distance, id=neighbor["id"], ts=neighbor["ts"]
                    ),
                )
            )
        return least(*candidates)

    bucketed = timeline.withColumn("stretch", explode(buckets))
    bucketed = bucketed.withColumns(
        {"payment": find_nearest("event_id"), "order": find_nearest("order_id")}
    )
    # No row can fall between mutual nearest neighbors, so the payment is in the order's row or an adjacent one.
    candidate_pair = build_struct(event_id="event_id", order_id="order.id")
    candidate_pairs = array(
        lag(candidate_pair).over(asc_window),
        candidate_pair,
        lead(candidate_pair).over(asc_window),
    )
    is_mutual = array_contains(
        "offers", build_struct(event_id="payment.id", order_id="order_id")
    )
    matched = bucketed.withColumn("offers", candidate_pairs).filter(
        is_mutual & (col("stretch") == get_bucket(epoch_micros))
    )
    return (
        matched.select("order_id", "payment.id", "payment.ts")
        .toDF("order_id", "event_id", "payment_ts")
        .dropna()
    )
