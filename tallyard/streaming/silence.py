"""Freshness alerts for logs that have stopped delivering events.

An idle log cannot advance its own watermark, so bucket-based alerts detect an outage only after it ends.
This job uses one shared clock for all logs, advanced by arrivals from any log and by an optional heartbeat.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    lit,
)
from pyspark.sql.streaming import StreamingQuery

from tallyard.functions.text import render_template
from tallyard.functions.time import (
    HOUR,
    bucket_start,
    from_instant,
    interval,
    format_minute,
)
from tallyard.operators.messages import with_outbox_columns, dashboard_link
from tallyard.operators.reshape import union_all
from tallyard.plans.defaults import DASHBOARD_URL, TEAM_CHAT
from tallyard.session import materialize
from tallyard.sources.outbox import queue_messages
from tallyard.sources.sinks import OutputDirectory
from tallyard.streaming.ledger import SnapshotTable
from tallyard.streaming.running import for_each_batch, read_arrivals, start

LOG_NAMES = ("feed_actions", "message_actions")

_LAST_SEEN_SCHEMA = "log_name string, last_at timestamp_ntz"
_ALERT_TEMPLATE = "Alert: {log_name} has delivered nothing since {since} UTC (limit {patience}). {link}"


def watch_batch(
    batch: DataFrame,
    batch_id: int,
    patience: timedelta,
    chat: str,
    dashboard_url: str,
    output: OutputDirectory,
) -> None:
    """Queue an alert in ``outbox`` for each delivery gap longer than ``patience``, whether resolved or ongoing.

    ``batch`` has the columns ``log_name`` (null for heartbeats) and ``received_at``. Alert IDs are derived from the
    log name and its last arrival time, so a long outage is reported once. For a log with no arrivals, the gap starts
    when monitoring began. Each log's last arrival time is stored in ``last_heard``.
    """
    # A gap longer than ``patience`` cannot fit in a bucket of that width, so its first and last arrivals suffice.
    buckets = materialize(
        batch.withColumn("slot", bucket_start("received_at", patience))
        .groupBy("log_name", "slot")
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
        .drop("slot")
    )
    time_bounds = buckets.agg(
        F.min("first_at").alias("began"), F.max("last_at").alias("now")
    )
    logs = time_bounds.withColumn("log_name", explode(lit(list(LOG_NAMES))))
    last_seen = SnapshotTable(
        batch.sparkSession, output.path("last_heard"), _LAST_SEEN_SCHEMA
    )
    previous = logs.join(last_seen.of_batch(batch_id - 1), "log_name", "left")
    spans = union_all(
        [
            previous.select("log_name", coalesce("last_at", "began").alias("last_at")),
            buckets.dropna(),
        ]
    )

    gaps = _find_delivery_gaps(
        union_all([spans, logs.select("log_name", col("now").alias("first_at"))]),
        patience,
    )
    gaps_with_links = gaps.withColumn(
        "link", dashboard_link(dashboard_url, "log_name", "silent_since")
    )
    text = render_template(
        _ALERT_TEMPLATE,
        patience=lit(str(patience)),
        since=format_minute("silent_since"),
    )
    alerts = with_outbox_columns(
        gaps_with_links, lit(chat), text, "silence", ["log_name", "silent_since"]
    )
    queue_messages(alerts, output.path("outbox"))
    last_seen.write(
        spans.groupBy("log_name").agg(F.max("last_at").alias("last_at")), batch_id
    )


def stream_silence_alerts(
    spark: SparkSession,
    feed_source: str,
    message_source: str,
    target: str,
    patience: timedelta = HOUR,
    chat: str = TEAM_CHAT,
    dashboard_url: str = DASHBOARD_URL,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that monitors the feed and message logs for delivery gaps.

    A live query (``every`` is set) adds a wall-clock heartbeat to detect when all logs stop at once.
    A replay of historical files uses only their arrival times.
    """
    output = OutputDirectory(spark, target, "stream_silence_alerts")
    streams = [
        read_arrivals(spark, source, name).select(
            lit(name).alias("log_name"), "received_at"
        )
        for name, source in zip(LOG_NAMES, (feed_source, message_source), strict=True)
    ]
    if every:
        heartbeats = (
            spark.readStream.format("rate")
            .options(rowsPerSecond=1, numPartitions=1)
            .load()
        )
        streams.append(
            heartbeats.select(from_instant("timestamp").alias("received_at"))
        )
    process_batch = partial(
        watch_batch,
        patience=patience,
        chat=chat,
        dashboard_url=dashboard_url,
        output=output,
    )
    return start(for_each_batch(union_all(streams), process_batch), output, every)


def _find_delivery_gaps(spans: DataFrame, patience: timedelta) -> DataFrame:
    """Return gaps longer than ``patience`` between each log's activity spans.

    A log's first span may have a null start, and its last span a null end.
    """
    window = Window.partitionBy("log_name").orderBy(
        asc_nulls_first("first_at"), asc_nulls_last("last_at")
    )
    return (
        spans.withColumn(
            "silent_since",
            F.max("last_at").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn("due_at", col("silent_since") + interval(patience))
        .filter(col("first_at") > col("due_at"))
        .select("log_name", "silent_since", "due_at")
    )
