"""Snapshots of the raw tables, bucketed for repeated user-level analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from tallyard.functions.numbers import zero_if_null
from tallyard.functions.time import Period
from tallyard.operators.joins import SALT_COLUMN
from tallyard.operators.reshape import union_all
from tallyard.session import shuffle_partitions
from tallyard.sources.buckets import write_buckets
from tallyard.sources.schemas import TABLES
from tallyard.sources.sinks import OutputDirectory
from tallyard.sources.warehouse import Warehouse


def snapshot_by_user(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    logs: Sequence[str] = ("feed_actions", "message_actions", "shop_events"),
    tables: Sequence[str] = ("app_users", "experiments", "assignments", "purchases"),
    buckets: int | None = None,
    target: str | None = None,
) -> DataFrame:
    """Bucket the logs by user into a new directory that serves as input for readout, session and metric jobs.

    Those jobs can then join and aggregate the logs without reshuffling them. High-volume accounts are salted across
    the ``buckets`` (by default, one per shuffle partition). The smaller ``tables`` are copied unchanged. Returns the
    row and user counts of each stored log.
    """
    warehouse = Warehouse(spark, data_dir, verify=True)
    output = OutputDirectory(spark, target, "snapshot_by_user")
    inputs = {name: warehouse.for_shuffle(name, period) for name in logs}
    inputs |= {name: warehouse.table(name) for name in tables if name not in logs}
    snapshot = Warehouse(spark, output.folder)
    summaries = []
    for name in tables:
        inputs[name].write.parquet(snapshot.path(name))
    for name in logs:
        (id_column,) = TABLES[name].identity
        write_buckets(
            inputs[name],
            snapshot.path(name),
            "user_id",
            id_column,
            buckets or shuffle_partitions(spark),
        )
        partial_counts = (
            snapshot.by_user(name, "user_id").groupBy("user_id", SALT_COLUMN).count()
        )
        aggregates = zero_if_null(F.sum("count")).alias("stored_rows"), count_distinct(
            "user_id"
        ).alias("users")
        summaries.append(
            partial_counts.select(lit(name).alias("log_name"), *aggregates)
        )
    return union_all(summaries)
