"""Read access to the directory of raw input tables."""

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from tallyard.functions.columns import ColumnOrName
from tallyard.functions.time import Period
from tallyard.operators.joins import SALT_COLUMN
from tallyard.session import (
    estimate_size_bytes,
    rebind_to_session,
    max_partition_bytes,
    clone_session,
)
from tallyard.sources.buckets import read_buckets
from tallyard.sources.files import list_partition_values, read_parquet, verify_schema
from tallyard.sources.schemas import SPAN, TABLES

# Maps each timestamp column to the derived date column that an event log may be partitioned by.
_DATE_PARTITION_COLUMNS = {"ts": "event_date", "received_at": "received_date"}

# Target input size per task for a log that is shuffled unaggregated. The rows are over 10x larger in memory.
_SCAN_BYTES = 16 << 20


def filter_to_period(df: DataFrame, period: Period, ts_column: str = "ts") -> DataFrame:
    """Filter to rows whose ``ts_column`` is in ``period``, pruning partitions if partitioned by that column's date."""
    if _DATE_PARTITION_COLUMNS.get(ts_column) in df.columns:
        df = df.filter(period.touches(_DATE_PARTITION_COLUMNS[ts_column]))
    return df.filter(period.contains(ts_column))


def filter_to_previous_day(
    df: DataFrame, run_date: date, ts_column: str = "ts"
) -> DataFrame:
    """Filter to rows from the day before ``run_date``."""
    return filter_to_period(df, Period.days_before(run_date, 1), ts_column)


@dataclass
class Warehouse:
    """A directory with one Parquet file or directory, ``<name>.parquet``, per raw table.

    With ``verify``, opening a table fails immediately if it does not match its declared schema.
    Jobs that publish output enable it so that they fail before writing.
    """

    spark: SparkSession
    folder: str
    verify: bool = False
    _opened: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)
    _verified: set[str] = field(default_factory=set, init=False, repr=False)

    def path(self, name: str) -> str:
        """Return the path of a raw table."""
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def table(
        self, name: str, period: Period | None = None, ts_column: str = "ts"
    ) -> DataFrame:
        """Read a table without deduplicating it, optionally filtered to rows whose ``ts_column`` is in ``period``."""
        path = self.path(name)
        if self.verify:
            for partition_path in self._parts(path, period, ts_column):
                self._verify(name, partition_path)
        if name not in self._opened:
            self._opened[name] = read_parquet(self.spark, path, TABLES[name].schema)
        df = self._opened[name]
        return (filter_to_period(df, period, ts_column) if period else df).drop(
            *_DATE_PARTITION_COLUMNS.values(), SPAN
        )

    def for_shuffle(self, name: str, period: Period | None = None) -> DataFrame:
        """Read a log like :meth:`table`, but in small splits, since a task may buffer all its rows for a shuffle.

        Split size comes from the config of the session that created the scan. Row groups are never split.
        """
        events = self.table(name, period)
        if (
            min(estimate_size_bytes(events), max_partition_bytes(self.spark))
            <= _SCAN_BYTES
        ):
            return events
        scan_session = clone_session(self.spark)
        scan_session.conf.set("spark.sql.files.maxPartitionBytes", _SCAN_BYTES)
        return rebind_to_session(
            Warehouse(scan_session, self.folder).table(name, period), self.spark
        )

    def by_user(
        self, name: str, *columns: str, period: Period | None = None
    ) -> DataFrame:
        """Read log columns for per-user processing. A bucketed table keeps its partitioning, avoiding a shuffle."""
        bucketed = read_buckets(self.spark, self.path(name), TABLES[name].schema)
        if bucketed is None:
            return self.for_shuffle(name, period).select(*columns)
        if self.verify:
            self._verify(name, self.path(name))
        return (filter_to_period(bucketed, period) if period else bucketed).select(
            *columns, SALT_COLUMN
        )

    def logs(
        self, period: Period | None = None, ts_column: str = "ts"
    ) -> tuple[DataFrame, DataFrame]:
        """Read the feed and messenger event logs with :meth:`table`."""
        return self.table("feed_actions", period, ts_column), self.table(
            "message_actions", period, ts_column
        )

    def distinct(
        self,
        name: str,
        *columns: ColumnOrName,
        period: Period | None = None,
        where: Column | str | None = None,
    ) -> DataFrame:
        """Deduplicate a table and return the given columns.

        Only these columns and the deduplication key are shuffled, and duplicates are dropped map-side first.
        """
        df = self.table(name, period)
        if where is not None:
            df = df.filter(where)
        dedup_keys = TABLES[name].identity
        if not dedup_keys:
            return df.distinct().select(*columns)
        selected_names = [column for column in columns if isinstance(column, str)]
        extra_keys = [key for key in dedup_keys if key not in selected_names]
        return df.select(*extra_keys, *columns).distinct().drop(*extra_keys)

    def _parts(self, path: str, period: Period | None, ts_column: str) -> list[str]:
        """Return the path of each day partition to be read, as schemas may differ, or the table path if none."""
        partition_paths = []
        for source_column, partition_column in _DATE_PARTITION_COLUMNS.items():
            days = list_partition_values(self.spark, path, partition_column)
            if period and source_column == ts_column:
                days &= set(map(str, period.days()))
            partition_paths += [
                f"{path}/{partition_column}={day}" for day in sorted(days)
            ]
        return partition_paths or [path]

    def _verify(self, name: str, path: str) -> None:
        if path not in self._verified:
            verify_schema(self.spark, path, TABLES[name].schema)
            self._verified.add(path)
