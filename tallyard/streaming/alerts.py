"""Anomaly alerts on hourly messenger metrics, raised as each hourly window closes."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyard.functions.metrics import MESSENGER_COUNTS
from tallyard.functions.time import HOUR, Period
from tallyard.operators.anomalies import (
    INCIDENT_HISTORY,
    detect_incidents,
    with_iqr_fences,
)
from tallyard.operators.grids import build_bucket_grid, reindex_to_grid
from tallyard.operators.messages import build_alert_messages
from tallyard.operators.reshape import unpivot_metrics
from tallyard.plans.defaults import DASHBOARD_URL, REPORTING_PERIOD, TEAM_CHAT
from tallyard.session import materialize
from tallyard.sources.files import create_empty_df, list_partition_values
from tallyard.sources.outbox import queue_messages
from tallyard.sources.sinks import OutputDirectory
from tallyard.streaming.lateness import LATENESS, on_time, start_recorded
from tallyard.streaming.running import for_each_batch, read_arrivals
from tallyard.streaming.windows import closed_buckets


def score_closed_hours(
    closed: DataFrame,
    batch_id: int,
    since: datetime,
    chat: str,
    dashboard_url: str,
    output: OutputDirectory,
) -> None:
    """Add a batch's closed hourly windows to ``history``, including empty ones, and queue their alerts in ``outbox``.

    A batch reads only the output of earlier batches and overwrites its own partition, so replays are idempotent.
    """
    spark = closed.sparkSession
    closed = materialize(closed)
    (latest_hour,) = closed.agg(F.max("bucket_start")).first()
    if latest_hour is None or latest_hour < since:
        return
    history = _read_recent_history(
        spark, output.path("history"), closed.schema, batch_id
    )
    (last_stored_hour,) = history.agg(F.max("bucket_start")).first()
    period = Period(
        last_stored_hour + HOUR if last_stored_hour else since, latest_hour + HOUR
    )
    grid = build_bucket_grid(spark, period, HOUR, "bucket_start")
    hourly_metrics = output.write(
        f"history/batch_id={batch_id}", reindex_to_grid(grid, closed)
    )

    baseline = history.filter(
        period.with_history(INCIDENT_HISTORY * HOUR).contains("bucket_start")
    )
    series = unpivot_metrics(
        baseline.unionByName(hourly_metrics), ["bucket_start"], list(MESSENGER_COUNTS)
    )
    incidents = detect_incidents(
        with_iqr_fences(series, ["metric"]), ["metric"]
    ).filter(period.contains("bucket_start"))
    queue_messages(
        build_alert_messages(incidents, chat, dashboard_url), output.path("outbox")
    )


def stream_alerts(
    spark: SparkSession,
    source: str,
    target: str,
    period: Period = REPORTING_PERIOD,
    chat: str = TEAM_CHAT,
    dashboard_url: str = DASHBOARD_URL,
    lateness: timedelta = LATENESS,
    every: timedelta | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Compare each closed hour's message and sender counts with the previous 24 hours; queue one alert per incident."""
    output = OutputDirectory(spark, target, "stream_alerts")
    stream = read_arrivals(spark, source, "message_actions", max_files)
    messages = on_time(stream, lateness).filter(period.contains("ts"))
    closed = closed_buckets(
        messages, MESSENGER_COUNTS, HOUR, lateness, mark_newest=True
    )
    batch_fn = partial(
        score_closed_hours,
        since=period.start,
        chat=chat,
        dashboard_url=dashboard_url,
        output=output,
    )
    return start_recorded(for_each_batch(closed, batch_fn), output, every, lateness)


def _read_recent_history(
    spark: SparkSession, path: str, schema: StructType, batch_id: int
) -> DataFrame:
    """Read enough earlier batches to score the next hour. Each stored batch contains at least one hour."""
    prior_ids = sorted(
        id_
        for id_ in map(int, list_partition_values(spark, path, "batch_id"))
        if id_ < batch_id
    )
    partition_paths = [
        f"{path}/batch_id={id_}" for id_ in prior_ids[-INCIDENT_HISTORY:]
    ]
    return (
        spark.read.schema(schema).parquet(*partition_paths)
        if partition_paths
        else create_empty_df(spark, schema)
    )
