"""Table-backed state for streaming jobs whose state must never be evicted by a watermark.

A batch reads only the partitions that could contain duplicates of its rows, regardless of the size of the history.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    lit,
    map_from_arrays,
    struct,
    when,
)

from tallyard.functions.time import EPOCH, HOUR, interval, time_literal
from tallyard.sources.files import (
    create_empty_df,
    exists,
    list_partition_values,
    read_if_present,
)
from tallyard.sources.schemas import SPAN
from tallyard.sources.sinks import rebalance_by_day


def epoch_hour(ts_column: str) -> Column:
    """Return the number of whole hours from the epoch to a timestamp."""
    return call_function("div", col(ts_column) - time_literal(EPOCH), interval(HOUR))


@dataclass(frozen=True)
class DeduplicatedTable:
    """An append-only table with one row per ``key``.

    ``shelf`` names the partition column, a date or a bucket. Within a partition, each write goes to a sub-partition
    named after the min-max span of its rows' ``position``, such as their hour. Rows with the same key must be
    identical, so they share both values, and only sub-partitions whose span overlaps the batch's are checked.
    """

    path: str
    key: Sequence[str]
    shelf: str
    position: Column

    def places(self, condition: Column) -> Column:
        """Aggregate the distinct (partition, position) pairs of matching rows. Days and hours have low cardinality."""
        pairs = collect_set(when(condition, struct(self.shelf, self.position)))
        return pairs.cast("array<struct<shelf: string, position: bigint>>")

    def append_new(self, df: DataFrame, partition_positions: Sequence[Row]) -> None:
        """Append the rows whose key is not yet stored, given their ``partition_positions`` from :meth:`places`.

        A replayed batch appends only the rows that its first attempt did not write.
        """
        spans = self._spans(partition_positions)
        self._append(
            df.distinct()
            .join(self._near(df, spans), list(self.key), "anti")
            .select(*df.columns),
            spans,
        )

    def _spans(self, partition_positions: Sequence[Row]) -> dict[str, tuple[int, int]]:
        """Return the minimum and maximum position per partition."""
        positions = {partition: [] for partition, _ in partition_positions}
        for partition, position in partition_positions:
            if position is not None:
                positions[partition].append(position)
        return {
            partition: (min(vals, default=None), max(vals, default=None))
            for partition, vals in positions.items()
        }

    def _near(self, df: DataFrame, spans: dict[str, tuple[int, int]]) -> DataFrame:
        spark, span_paths = df.sparkSession, []
        for partition, (batch_min, batch_max) in spans.items():
            partition_path = f"{self.path}/{self.shelf}={partition}"
            for span in list_partition_values(spark, partition_path, SPAN):
                span_min, span_max = map(int, span.split("to"))
                if span_min <= batch_max and batch_min <= span_max:
                    span_paths.append(f"{partition_path}/{SPAN}={span}")
        schema = df.drop(self.shelf).schema
        return (
            spark.read.schema(schema).parquet(*span_paths)
            if span_paths
            else create_empty_df(spark, schema)
        )

    def _append(self, df: DataFrame, spans: dict[str, tuple[int, int]]) -> None:
        if spans:
            span_map = map_from_arrays(
                lit(list(spans)),
                lit([f"{low}to{high}" for low, high in spans.values()]),
            )
            output_df = rebalance_by_day(df, self.shelf).withColumn(
                SPAN, span_map[col(self.shelf).cast("string")]
            )
            output_df.write.mode("append").partitionBy(self.shelf, SPAN).parquet(
                self.path
            )


@dataclass(frozen=True)
class SnapshotTable:
    """A table to which every batch writes a full snapshot.

    Batches rotate through ``turns`` directories (at least two), so a batch never overwrites the snapshot it reads
    and can be replayed after a crash at any point.
    """

    spark: SparkSession
    path: str
    schema: str
    turns: int = 2

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's snapshot, overwriting the oldest one."""
        writer = df.withColumn("batch_id", lit(batch_id)).write.partitionBy("batch_id")
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self._folder(batch_id)
        )

    def batch_ids(self) -> list[int]:
        """Return the IDs of the batches that have a complete snapshot."""
        paths = [
            self._folder(int(slot))
            for slot in list_partition_values(self.spark, self.path, "turn")
        ]
        committed_paths = [
            path for path in paths if exists(self.spark, f"{path}/_SUCCESS")
        ]
        return [
            int(id_)
            for path in committed_paths
            for id_ in list_partition_values(self.spark, path, "batch_id")
        ]

    def of_batch(self, batch_id: int) -> DataFrame:
        """Read a batch's snapshot, or return an empty DataFrame if there is none."""
        return read_if_present(
            self.spark, f"{self._folder(batch_id)}/batch_id={batch_id}", self.schema
        )

    def latest(self) -> DataFrame:
        """Read the latest complete snapshot."""
        return self.of_batch(max(self.batch_ids(), default=-1))

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/turn={batch_id % self.turns}"
