"""Ingestion of the raw feed stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyard.functions.columns import first_matching_reason
from tallyard.functions.time import day_of, interval
from tallyard.session import materialize
from tallyard.sources.sinks import OutputDirectory
from tallyard.streaming.ledger import DeduplicatedTable, epoch_hour
from tallyard.streaming.running import for_each_batch, read_arrivals, start

MAX_DELAY = timedelta(hours=72)


def ingest_feed_batch(
    batch: DataFrame, output: OutputDirectory, max_delay: timedelta = MAX_DELAY
) -> None:
    """Add a batch's good rows to ``feed_actions.parquet``, and the others with their ``status`` to ``quarantine``.

    The first is divided by ``event_date``, a layout in which every job opens only the days that it needs.
    The second is divided by ``received_date``, since its rows' own times cannot be trusted. Copies arrive at
    the same time, so in both only the batch's own hours of arrival are searched for them.
    """
    ts = col("ts")
    received_at = col("received_at")
    arrival_hour = epoch_hour("received_at")
    status = first_matching_reason(
        {
            "no_user": col("user_id").isNull(),
            "no_action": col("action_type").isNull(),
            "clock_ahead": ts > received_at,
            "too_late": received_at > ts + interval(max_delay),
        }
    )
    feed = DeduplicatedTable(
        output.path("feed_actions.parquet"), ["event_id"], "event_date", arrival_hour
    )
    quarantine = DeduplicatedTable(
        output.path("quarantine"), ["event_id"], "received_date", arrival_hour
    )
    validated = batch.withColumns(
        {
            "event_date": day_of(ts),
            "status": status,
            "received_date": day_of(received_at),
        }
    )
    is_valid = col("status").isNull()
    stats = Observation()
    # The pass that materializes invalid rows also collects the days and hours each table must check for duplicates.
    observed = validated.observe(
        stats,
        feed.places(is_valid).alias("good"),
        quarantine.places(~is_valid).alias("bad"),
    )
    rejected = materialize(observed.filter(~is_valid).drop("event_date"))
    feed.append_new(
        validated.filter(is_valid).drop("status", "received_date"), stats.get["good"]
    )
    quarantine.append_new(rejected, stats.get["bad"])


def stream_feed_ingest(
    spark: SparkSession,
    source: str,
    target: str,
    max_delay: timedelta = MAX_DELAY,
    every: timedelta | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Ingest the feed stream, removing duplicates and quarantining invalid rows. Late rows are never dropped."""
    output = OutputDirectory(spark, target, "stream_feed_ingest")
    stream = read_arrivals(spark, source, "feed_actions", max_files)
    return start(
        for_each_batch(
            stream, lambda batch, _: ingest_feed_batch(batch, output, max_delay)
        ),
        output,
        every,
    )
