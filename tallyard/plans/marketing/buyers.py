"""Buyer segmentation for targeted marketing."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_date

from tallyard.functions.numbers import money_sum
from tallyard.functions.time import WEEK, time_literal
from tallyard.operators.segments import segment_buyers
from tallyard.plans.defaults import WEEKLY_RUNS
from tallyard.sources.sinks import (
    OutputDirectory,
    read_day_partitions,
    overwrite_day_partitions,
)
from tallyard.sources.warehouse import Warehouse


def buyer_value_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: Sequence[date] = WEEKLY_RUNS,
    target: str | None = None,
) -> DataFrame:
    """Segment buyers by recency, frequency and monetary value (RFM), and track weekly segment transitions.

    Overwrites the ``as_of`` partitions of ``segments`` and of ``moves``, which holds buyer counts and revenue by previous
    and current segment. The previous week's segments come from the same run if available, otherwise from the stored
    table, so a weekly run needs only its own date.
    """
    if not as_of:
        raise ValueError("name at least one date")
    purchases = (
        Warehouse(spark, data_dir, verify=True)
        .table("purchases")
        .filter(col("ts") < time_literal(max(as_of)))
    )
    output = OutputDirectory(spark, target, "buyer_value_segments")
    current_segments = segment_buyers(purchases, as_of)
    path = output.path("segments")
    lookback_dates = [day - WEEK for day in as_of if day - WEEK not in as_of]
    previous_week_window = (
        Window.partitionBy("user_id")
        .orderBy(unix_date("as_of"))
        .rangeBetween(-WEEK.days, -WEEK.days)
    )
    segment_history = current_segments.unionByName(
        read_day_partitions(
            spark, path, current_segments.schema, lookback_dates, "as_of"
        )
    )
    segments = segment_history.withColumn(
        "previous_segment", F.max("segment").over(previous_week_window)
    )
    overwrite_day_partitions(segments, path, as_of, "as_of")

    stored_segments = read_day_partitions(spark, path, segments.schema, as_of, "as_of")
    aggregations = count("*").alias("buyers"), money_sum("revenue").alias("revenue")
    transitions = stored_segments.groupBy("as_of", "previous_segment", "segment").agg(
        *aggregations
    )
    overwrite_day_partitions(
        transitions, output.path("moves"), as_of, "as_of", small_days=True
    )
    return stored_segments
