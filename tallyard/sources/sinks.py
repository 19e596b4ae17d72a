"""Idempotent Parquet writers."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyard.session import (
    fits_broadcast,
    materialize,
    new_checkpoint_path,
    shuffle_partitions,
)
from tallyard.sources.files import (
    create_empty_df,
    hadoop_path,
    list_partition_values,
    read_parquet,
)

_SMALL_DAY_WRITERS = 16

_log = logging.getLogger(__name__)


class OutputDirectory:
    """A job's output directory, with one subdirectory per table. Other contents are left untouched.

    If ``folder`` is not set, the job writes to a new directory inside the session's shared directory.
    """

    def __init__(self, spark: SparkSession, folder: str | None, job: str) -> None:
        self.spark, self.job = spark, job
        self.folder = folder.rstrip("/") if folder else new_checkpoint_path(spark, job)
        _log.info("%s writes to %s", job, self.folder)

    def path(self, table: str) -> str:
        """Return the path of an output table."""
        return f"{self.folder}/{table}"

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite an output table and read it back."""
        df.write.mode("overwrite").parquet(self.path(table))
        return read_parquet(df.sparkSession, self.path(table), df.schema)

    def write_days(self, table: str, df: DataFrame, days: Sequence[date]) -> DataFrame:
        """Overwrite the given day partitions of a summary table and read them back."""
        overwrite_day_partitions(df, self.path(table), days, small_days=True)
        return read_day_partitions(df.sparkSession, self.path(table), df.schema, days)


def list_day_partitions(
    spark: SparkSession, path: str, day_column: str = "event_date"
) -> set[date]:
    """Return the dates for which a table has a partition."""
    return set(map(date.fromisoformat, list_partition_values(spark, path, day_column)))


def create_day_partitions(
    spark: SparkSession, path: str, days: Sequence[date], day_column: str = "event_date"
) -> None:
    """Create a partition directory for each day, so that days without rows also count as written."""
    for day in days:
        filesystem, partition_path = hadoop_path(spark, f"{path}/{day_column}={day}")
        filesystem.mkdirs(partition_path)


def read_day_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    days: Sequence[date],
    day_column: str = "event_date",
) -> DataFrame:
    """Read the given day partitions without listing the files of any other partition."""
    paths = [
        f"{path}/{day_column}={day}"
        for day in sorted(list_day_partitions(spark, path, day_column) & set(days))
    ]
    if not paths:
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*paths)
        .select(*schema.names)
    )


def overwrite_day_partitions(
    df: DataFrame,
    path: str,
    days: Sequence[date],
    day_column: str = "event_date",
    small_days: bool = False,
) -> None:
    """Overwrite the given day partitions with ``df``, leaving all other partitions unchanged.

    New rows are fully computed before any existing partition is modified. A requested partition with no new
    rows is truncated, which Spark's dynamic partition overwrite would not do by itself. Set ``small_days`` for
    summary tables: they are materialized first, so that their actual size determines the write strategy.
    """
    spark = df.sparkSession
    output_df = df.filter(col(day_column).isin(list(days)))
    stale_days = list_day_partitions(spark, path, day_column) & set(days)
    if stale_days or small_days:
        output_df = materialize(output_df)
    if stale_days:
        stale_days -= set(collect_distinct_days(output_df, day_column))
    writer = rebalance_by_day(output_df, day_column).write.partitionBy(day_column)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    for day in sorted(stale_days):
        output_df.drop(day_column).limit(0).write.mode("overwrite").parquet(
            f"{path}/{day_column}={day}"
        )


def collect_distinct_days(df: DataFrame, day_column: str) -> list[date]:
    """Return the distinct dates in ascending order. Dates have low cardinality, so collecting them is safe."""
    return sorted(day for (day,) in df.select(day_column).distinct().collect())


def rebalance_by_day(df: DataFrame, day_column: str) -> DataFrame:
    """Repartition by day for writing, letting adaptive query execution (AQE) split large days.

    AQE would also coalesce all small days into one task. Opening their files costs more than writing the rows, so
    a DataFrame that is known to be small gets a fixed partition count to write its days in parallel instead.
    """
    if fits_broadcast(df):
        return df.repartition(
            min(shuffle_partitions(df.sparkSession), _SMALL_DAY_WRITERS), day_column
        )
    return df.hint("rebalance", day_column)
