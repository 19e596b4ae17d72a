"""A persistent index of the arrival dates contained in each log file.

Files are identified by the path, size and modification time from a directory listing. Each new file is scanned once,
for ``received_at`` only, and the scan is skipped if its partition path gives the date. A load then reads only the
files for its own dates, regardless of how the logs are partitioned.
"""

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    regexp_extract,
)

from tallyard.functions.time import day_of
from tallyard.operators.reshape import union_all
from tallyard.session import materialize
from tallyard.sources.files import (
    FILE_LISTING_SCHEMA,
    create_empty_df,
    exists,
    list_files,
    escape_glob,
    read_if_present,
    verify_schema,
)
from tallyard.sources.schemas import TABLES
from tallyard.sources.sinks import collect_distinct_days
from tallyard.sources.warehouse import Warehouse

_INDEX_SCHEMA = f"{FILE_LISTING_SCHEMA}, log_name string, dates array<date>"
_DATE_PARTITION_PATTERN = r"/received_date=(\d{4}-\d\d-\d\d)/"


class ArrivalIndex:
    """Index of the log files present at first access. The table at ``path`` has one row per indexed file."""

    def __init__(self, warehouse: Warehouse, logs: Sequence[str], path: str) -> None:
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.logs = logs
        self.path = path

    def dates(self) -> list[date]:
        """Return the distinct arrival dates, oldest first."""
        return collect_distinct_days(self.holdings(), "received_date")

    def holdings(self) -> DataFrame:
        """Return each ``received_date`` with the ``path`` of every file containing rows for that date."""
        return self._files.select(explode("dates").alias("received_date"), "path")

    def read(self, log_name: str, dates: Sequence[date]) -> DataFrame:
        """Read the rows of a log that arrived on the given dates."""
        files = self._files.filter(
            (col("log_name") == log_name) & arrays_overlap("dates", lit(list(dates)))
        )
        return (
            self._opened(log_name, files)
            .filter(day_of("received_at").isin(list(dates)))
            .drop("uri")
        )

    @cached_property
    def _files(self) -> DataFrame:
        listing = materialize(union_all(map(self._listed, self.logs)))
        new_files = materialize(
            listing.join(
                read_if_present(self.spark, self.path, _INDEX_SCHEMA),
                listing.columns,
                "anti",
            )
        )
        if not new_files.isEmpty():
            self._dated(new_files).write.mode("append").parquet(self.path)
        return read_if_present(self.spark, self.path, _INDEX_SCHEMA).join(
            listing, listing.columns, "semi"
        )

    def _listed(self, log_name: str) -> DataFrame:
        if not exists(self.spark, self.warehouse.path(log_name)):
            raise FileNotFoundError(self.warehouse.path(log_name))
        return list_files(
            self.spark, escape_glob(self.warehouse.path(log_name))
        ).withColumn("log_name", lit(log_name))

    def _dated(self, files: DataFrame) -> DataFrame:
        partition_date = regexp_extract("path", _DATE_PARTITION_PATTERN, 1).try_cast(
            "date"
        )
        scans = [
            self._opened(
                name, files.filter(partition_date.isNull() & (col("log_name") == name))
            )
            for name in self.logs
        ]
        file_dates = union_all(
            df.select("uri", day_of("received_at").alias("day")) for df in scans
        ).distinct()
        joined = files.join(
            file_dates.groupBy("uri").agg(collect_list("day").alias("dates")),
            "uri",
            "left",
        )
        return joined.withColumn(
            "dates", coalesce("dates", array_compact(array(partition_date)))
        )

    def _opened(self, log_name: str, files: DataFrame) -> DataFrame:
        """Read the given files, adding each row's file ``uri``. Paths are collected to the driver, as in any scan."""
        schema = TABLES[log_name].schema
        paths = [escape_glob(path) for (path,) in files.select("path").collect()]
        if not paths:
            return create_empty_df(self.spark, f"{schema}, uri string")
        if self.warehouse.verify:
            for sample_path in {
                path.rpartition("/")[0]: path for path in paths
            }.values():
                verify_schema(self.spark, sample_path, schema)
        return (
            self.spark.read.schema(schema)
            .parquet(*paths)
            .select("*", col("_metadata.file_path").alias("uri"))
        )
