"""Time grids and gap filling. An empty hour or a missing segment is often meaningful, so it gets an explicit row."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from tallyard.functions.numbers import zero_if_null
from tallyard.functions.time import (
    Grain,
    Period,
    floor_time,
    interval,
    period_start,
    time_literal,
)


def build_calendar(
    spark: SparkSession, period: Period, grain: Grain, output_col: str
) -> DataFrame:
    """Build a date spine with the start date of every day, week or month that overlaps a period."""
    day = date_add(lit(period.first_day), col("id").cast("int"))
    start = period_start(day, grain)
    is_period_start = (day == start) | (col("id") == 0)
    return (
        spark.range(0, len(period.days()), numPartitions=1)
        .filter(is_period_start)
        .select(start.alias(output_col))
    )


def trim_to_complete_buckets(period: Period, width: timedelta) -> Period:
    """Trim partial buckets from both ends of a period."""
    start = floor_time(period.start, width)
    if start < period.start:
        start += width
    return Period(start, max(start, floor_time(period.end, width)))


def build_bucket_grid(
    spark: SparkSession, period: Period, width: timedelta, output_col: str
) -> DataFrame:
    """Build a grid with the start time of every complete bucket in a period."""
    trimmed = trim_to_complete_buckets(period, width)
    start = time_literal(trimmed.start) + interval(width) * col("id")
    return spark.range(
        0, (trimmed.end - trimmed.start) // width, numPartitions=1
    ).select(start.alias(output_col))


def reindex_to_grid(grid: DataFrame, df: DataFrame) -> DataFrame:
    """Left join ``df`` onto ``grid``, filling missing measures with 0."""
    measures = [name for name in df.columns if name not in grid.columns]
    return grid.join(df, grid.columns, "left").withColumns(
        {name: zero_if_null(name) for name in measures}
    )


def fill_gaps(
    df: DataFrame,
    by: Sequence[str],
    axis_col: str,
    step: Column,
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Insert a zero-filled row for every missing step of ``axis_col`` in each series.

    ``df`` must have at most one row per series and step, all between ``first`` and ``last`` inclusive. These bounds
    default to each series' own first and last row.
    """
    series_window = Window.partitionBy(*by).orderBy(axis_col)
    current = col(axis_col)
    span_start = (
        current
        if first is None
        else when(lag(axis_col).over(series_window).isNull(), first).otherwise(current)
    )
    span_end = coalesce(
        lead(axis_col).over(series_window) - step, current if last is None else last
    )
    axis_type = df.schema[axis_col].dataType
    spans = df.withColumns(
        {"_since": span_start.cast(axis_type), "_until": span_end.cast(axis_type)}
    )
    exploded = spans.withColumn("_at", explode(sequence("_since", "_until", step)))
    measures = [
        when(col("_at") == current, col(field.name))
        .otherwise(lit(0).cast(field.dataType))
        .alias(field.name)
        for field in df.schema
        if field.name not in (*by, axis_col)
    ]
    return exploded.select(*by, col("_at").alias(axis_col), *measures)
