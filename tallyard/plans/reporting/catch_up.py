"""Incremental daily load by arrival date that merges late-arriving rows into previously loaded days."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    explode,
    lit,
    when,
)
from pyspark.sql.types import StructType

from tallyard.functions.columns import first_matching_reason, alias_columns
from tallyard.functions.metrics import DistinctCount
from tallyard.functions.time import DAY, Period, day_of
from tallyard.operators.counting import count_distinct_ids
from tallyard.operators.engagement import JOINT_LOG_COUNTS, union_logs
from tallyard.sources.arrivals import ArrivalIndex
from tallyard.sources.files import read_if_present
from tallyard.sources.sinks import (
    OutputDirectory,
    collect_distinct_days,
    read_day_partitions,
    overwrite_day_partitions,
)
from tallyard.sources.warehouse import Warehouse

MAX_DELAY_DAYS = 3

_LOGS = ("feed_actions", "message_actions")
_COUNTERS = ("views", "likes", "messages", "late_rows")
_TOTALS_SCHEMA = "event_date date, os string, active_users bigint, views bigint, likes bigint, messages bigint, late_rows bigint"

_log = logging.getLogger(__name__)


class ArrivalLoader:
    """Incrementally loads both logs, by ``received_at`` date, into the tables of one target directory.

    For each arrival date, ``user_activity`` stores counts per user and event date, and ``quarantine`` stores rows
    with implausible timestamps. ``daily_totals`` is recomputed from ``user_activity`` for the affected event dates
    only, which keeps distinct user counts exact. Every step overwrites whole date partitions and
    ``finished_loads`` is written last, so loads are idempotent and safe to interrupt at any point.
    ``known_files`` indexes the dates in each log file, and ``loaded_files`` records the source files of each finished
    date. A finished date's files are not read again unless a new file arrives for it.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        output: OutputDirectory,
        max_delay_days: int = MAX_DELAY_DAYS,
    ) -> None:
        self.spark = warehouse.spark
        self.arrivals = ArrivalIndex(warehouse, _LOGS, output.path("known_files"))
        self.users = warehouse.table("app_users")
        self.output = output
        self.max_delay_days = max_delay_days

    def pending_dates(self, arrivals: Period | None = None) -> list[date]:
        """Return the arrival dates with rows not covered by a finished load, oldest first."""
        if finished := self._finished_dates():
            finished -= self._reopened_dates()
        unfinished = sorted(set(self.arrivals.dates()) - finished)
        return [
            day
            for day in unfinished
            if arrivals is None or arrivals.first_day <= day <= arrivals.last_day
        ]

    def load(self, received_dates: Sequence[date], as_of: date | None = None) -> None:
        """Merge the rows received on these dates into the target tables and mark dates before ``as_of`` as finished.

        Without ``as_of``, the latest date stays unfinished because its rows may still be arriving.
        """
        delay = datediff("received_date", "event_date")
        reason = first_matching_reason(
            {"clock_ahead": delay < 0, "too_late": delay > self.max_delay_days}
        )
        events = self._arrived(received_dates).withColumn("reason", reason)

        rejected = events.filter(col("reason").isNotNull()).distinct()
        overwrite_day_partitions(
            rejected, self.output.path("quarantine"), received_dates, "received_date"
        )
        activity = _aggregate_user_activity(events.filter(col("reason").isNull()))
        overwrite_day_partitions(
            activity, self.output.path("user_activity"), received_dates, "received_date"
        )
        self._recompute_totals(received_dates, activity.schema)
        self._mark_finished(received_dates, as_of or max(received_dates))

    def totals(self) -> DataFrame:
        """Return the stored totals per ``event_date`` and ``os``."""
        return read_if_present(
            self.spark, self.output.path("daily_totals"), _TOTALS_SCHEMA
        )

    def _arrived(self, received_dates: Sequence[date]) -> DataFrame:
        logs = [self.arrivals.read(log_name, received_dates) for log_name in _LOGS]
        return union_logs(*logs).withColumns(
            {"event_date": day_of("ts"), "received_date": day_of("received_at")}
        )

    def _finished_dates(self) -> set[date]:
        finished = read_if_present(
            self.spark, self.output.path("finished_loads"), "received_date date"
        )
        return set(collect_distinct_days(finished, "received_date"))

    def _loaded_files(self) -> DataFrame:
        return read_if_present(
            self.spark,
            self.output.path("loaded_files"),
            "received_date date, path string",
        )

    def _reopened_dates(self) -> set[date]:
        """Return the finished dates that have new files (e.g. after a collector outage) and no missing ones.

        A load overwrites the whole date partition. If earlier files have expired, reloading would drop their rows,
        so such a date is skipped unless it is passed to :meth:`load` explicitly.
        """
        current = self.arrivals.holdings().withColumn("there", lit(True))
        files = current.join(
            self._loaded_files().withColumn("loaded", lit(True)),
            ["received_date", "path"],
            "full",
        )
        counts = {
            "files": count("*"),
            "loaded": count("loaded"),
            "there": count("there"),
        }
        dates_with_new_files = (
            files.groupBy("received_date")
            .agg(*alias_columns(counts))
            .filter("0 < loaded AND loaded < files")
        )
        has_all_files = dict(
            dates_with_new_files.select(
                "received_date", col("there") == col("files")
            ).collect()
        )
        if skipped_dates := sorted(
            str(day) for day in has_all_files if not has_all_files[day]
        ):
            _log.warning(
                "new files of %s are not loaded, since earlier ones are gone",
                ", ".join(skipped_dates),
            )
        return {day for day in has_all_files if has_all_files[day]}

    def _mark_finished(self, received_dates: Sequence[date], as_of: date) -> None:
        already_finished = self._finished_dates()
        complete_dates = {
            day for day in received_dates if day < as_of or day in already_finished
        }
        if complete_dates:
            files = self.arrivals.holdings().filter(
                col("received_date").isin(complete_dates)
            )
            files.subtract(self._loaded_files()).write.mode("append").parquet(
                self.output.path("loaded_files")
            )
        if new_dates := sorted(complete_dates - already_finished):
            markers = self.spark.range(0, 1, numPartitions=1).select(
                explode(lit(new_dates)).alias("received_date")
            )
            markers.write.mode("append").parquet(self.output.path("finished_loads"))

    def _recompute_totals(
        self, received_dates: Sequence[date], schema: StructType
    ) -> None:
        def read_activity(dates: Sequence[date]) -> DataFrame:
            return read_day_partitions(
                self.spark,
                self.output.path("user_activity"),
                schema,
                dates,
                "received_date",
            )

        affected_dates = collect_distinct_days(
            read_activity(received_dates), "event_date"
        )
        source_dates = sorted(
            {
                day + delay * DAY
                for day in affected_dates
                for delay in range(self.max_delay_days + 1)
            }
        )
        totals = (
            read_activity(source_dates)
            .join(self.users, "user_id", "left")
            .groupBy("event_date", "os")
            .agg(
                count_distinct("user_id").alias("active_users"),
                *alias_columns({name: F.sum(name) for name in _COUNTERS}),
            )
        )
        overwrite_day_partitions(
            totals, self.output.path("daily_totals"), affected_dates, small_days=True
        )


def catch_up(
    spark: SparkSession,
    data_dir: str,
    arrivals: Period | None = None,
    days_per_load: int = 7,
    max_delay_days: int = MAX_DELAY_DAYS,
    target: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Load all pending arrival dates, oldest first, and return the totals per day and OS.

    After an interruption, the next run resumes at the first unfinished date. Rows dated after their arrival, or more
    than ``max_delay_days`` before it, are quarantined. Only dates before ``as_of`` (by default, the latest arrival)
    are marked finished; later dates are loaded with the data available and reloaded by the next run. A finished date
    is reloaded when a new file arrives for it, provided that all of its earlier files still exist.
    """
    loader = ArrivalLoader(
        Warehouse(spark, data_dir, verify=True),
        OutputDirectory(spark, target, "catch_up"),
        max_delay_days,
    )
    pending = loader.pending_dates(arrivals)
    for start in range(0, len(pending), days_per_load):
        loader.load(pending[start : start + days_per_load], as_of or pending[-1])
    return loader.totals()


def _aggregate_user_activity(valid_events: DataFrame) -> DataFrame:
    counts = {**JOINT_LOG_COUNTS, "actions": DistinctCount("row_id", "NOT is_message")}
    activity = count_distinct_ids(
        valid_events, ["received_date", "event_date", "user_id"], counts
    )
    late_rows = when(
        col("received_date") > col("event_date"), col("actions") + col("messages")
    ).otherwise(0)
    return activity.withColumn("late_rows", late_rows).drop("actions")
