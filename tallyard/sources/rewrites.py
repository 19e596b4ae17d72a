"""Crash-safe rewrites of day partitions in a table that holds the only copy of its data.

Overwriting a directory is not atomic, so a crash partway through could lose a partition. New rows are therefore staged
next to the table, and a commit marker records that staging is complete. From then on, copying them into the table can
be retried until it succeeds.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from tallyard.sources.files import (
    create_empty_df,
    exists,
    read_if_present,
    read_json_metadata,
    read_parquet,
    write_json_metadata,
)
from tallyard.sources.schemas import SPAN
from tallyard.sources.sinks import rebalance_by_day

DAY_COLUMN = "event_date"


@dataclass(frozen=True)
class PartitionRewriter:
    """Rewrites day partitions of the table at ``path``, keeping staging files and reports in ``journal``.

    No other writer may modify those partitions from :meth:`stage` until :meth:`finish` has succeeded.
    """

    spark: SparkSession
    path: str
    journal: str

    def read(self, days: Sequence[date]) -> DataFrame:
        """Read the given day partitions, merging the schemas of their files."""
        partition_paths = [f"{self.path}/{DAY_COLUMN}={day}" for day in days]
        return self.spark.read.options(basePath=self.path, mergeSchema="true").parquet(
            *partition_paths
        )

    def stage(
        self,
        existing: Sequence[Row],
        df: DataFrame,
        build_report: Callable[[Sequence[Row]], DataFrame],
    ) -> None:
        """Stage ``df`` to replace whole days.

        ``existing`` holds the :func:`partition_columns` values of each current partition of those days.
        ``build_report`` receives the row ``count`` per partition, read back from staging, and may raise to abort.
        """
        self.finish()
        df.write.mode("overwrite").parquet(self._staged)
        columns = partition_columns(df)
        step_id = uuid.uuid4().hex
        staged_counts = (
            read_parquet(self.spark, self._staged, df.schema)
            .groupBy(*columns)
            .count()
            .collect()
        )
        build_report(staged_counts).write.mode("overwrite").parquet(
            f"{self.journal}/staged_report"
        )
        emptied = sorted(
            _get_partition_paths(existing, columns)
            - _get_partition_paths(staged_counts, columns)
        )
        write_json_metadata(
            self.spark,
            self._note,
            {"step": step_id, "schema": df.schema.jsonValue(), "emptied": emptied},
        )

    def finish(self) -> None:
        """Commit any pending rewrite and publish its report, then clear the staged rows so that no copy remains."""
        if pending := read_json_metadata(self.spark, self._note):
            df = read_parquet(
                self.spark, self._staged, StructType.fromJson(pending["schema"])
            )
            writer = rebalance_by_day(df, DAY_COLUMN).write.partitionBy(
                *partition_columns(df)
            )
            writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(self.path)
            for partition in pending["emptied"]:
                df.drop(*partition_columns(df)).limit(0).write.mode(
                    "overwrite"
                ).parquet(f"{self.path}/{partition}")
            report = self.spark.read.parquet(f"{self.journal}/staged_report")
            report.write.mode("overwrite").parquet(
                f"{self.journal}/reports/step=s{pending['step']}"
            )
            write_json_metadata(self.spark, self._note, None)
        if exists(self.spark, self._staged):
            create_empty_df(self.spark, f"{DAY_COLUMN} date").write.mode(
                "overwrite"
            ).parquet(self._staged)

    def reports(self, schema: str) -> DataFrame:
        """Read the reports of all completed rewrites. Each report appears exactly once."""
        return read_if_present(self.spark, f"{self.journal}/reports", schema)

    @property
    def _staged(self) -> str:
        return f"{self.journal}/staged_rows"

    @property
    def _note(self) -> str:
        return f"{self.journal}/pending.json"


def partition_columns(df: DataFrame) -> list[str]:
    """Return the partition columns present in ``df``."""
    return [name for name in (DAY_COLUMN, SPAN) if name in df.columns]


def _get_partition_paths(rows: Sequence[Row], columns: Sequence[str]) -> set[str]:
    return {"/".join(f"{name}={row[name]}" for name in columns) for row in rows}
