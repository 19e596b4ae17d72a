"""Streaming attribution of feed likes to the views that preceded them."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallyard.functions.metrics import IS_LIKE, IS_VIEW
from tallyard.functions.time import bucket_start, day_of, interval, time_literal
from tallyard.session import materialize
from tallyard.sources.sinks import OutputDirectory
from tallyard.streaming.lateness import LATENESS, on_time, start_recorded
from tallyard.streaming.ledger import SnapshotTable
from tallyard.streaming.running import for_each_batch, read_arrivals

_ACTIONS_SCHEMA = "event_id bigint, user_id bigint, post_id bigint, action_type string, ts timestamp_ntz"


def match_views_to_likes(actions: DataFrame, reach: timedelta) -> DataFrame:
    """Return each view with ``liked_at``, the user's first like of that post at or up to ``reach`` after the view.

    Views and likes are sorted together in time buckets of width ``reach``, and each like is also copied to the previous
    bucket. This avoids a pairwise join and limits skew, as even one user's actions on one post are split by time.
    """
    bucket = col("slot")
    target_buckets = when(
        expr(IS_LIKE), array(bucket, bucket - interval(reach))
    ).otherwise(array(bucket))
    bucketed = actions.withColumn("slot", bucket_start("ts", reach)).withColumn(
        "slot", explode(target_buckets)
    )
    window = Window.partitionBy("user_id", "post_id", "slot").orderBy(desc("ts"))
    views = bucketed.withColumn(
        "next_like", F.min(when(expr(IS_LIKE), col("ts"))).over(window)
    ).filter(IS_VIEW)
    liked_at = when(col("next_like") <= col("ts") + interval(reach), col("next_like"))
    return views.select(
        "event_id", "user_id", "post_id", "ts", liked_at.alias("liked_at")
    )


def close_views(
    batch: DataFrame,
    batch_id: int,
    reach: timedelta,
    lateness: timedelta,
    output: OutputDirectory,
) -> None:
    """Write the views whose attribution window closes in this batch, and save pending actions to ``open_actions``.

    A batch reads the previous batch's state and overwrites only its own partitions, so replays are idempotent.
    """
    state = SnapshotTable(
        batch.sparkSession, output.path("open_actions"), _ACTIONS_SCHEMA
    )
    pending = state.of_batch(batch_id - 1)

    def is_open(max_ts: datetime | None) -> Column:
        return (
            col("ts") >= time_literal(max_ts - reach - lateness)
            if max_ts
            else lit(True)
        )

    (prev_max_ts,) = pending.agg(F.max("ts")).first()
    deduped = pending.union(
        batch.select(*pending.columns).filter(is_open(prev_max_ts))
    ).distinct()
    stats = Observation()
    actions = materialize(
        deduped.observe(stats, F.max("ts").alias("newest")).withColumn(
            "event_date", day_of("ts")
        )
    )
    max_ts = stats.get["newest"]
    closed = (
        match_views_to_likes(actions, reach)
        .filter(~is_open(max_ts))
        .withColumn("batch_id", lit(batch_id))
    )
    writer = (
        closed.write.partitionBy("batch_id")
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.parquet(output.path("views"))
    # Also filter on the date: Spark can push that predicate down to skip Parquet pages, but not the one on ts.
    is_recent = (
        col("event_date") >= day_of(time_literal(max_ts - reach - lateness))
        if max_ts
        else lit(True)
    )
    state.write(
        actions.filter(is_recent & is_open(max_ts)).select(*pending.columns), batch_id
    )


def stream_liked_views(
    spark: SparkSession,
    source: str,
    target: str,
    reach: timedelta = timedelta(minutes=10),
    lateness: timedelta = LATENESS,
    every: timedelta | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Append each view to ``views`` with the time of its attributed like, once no matching like can still arrive."""
    output = OutputDirectory(spark, target, "stream_liked_views")
    feed = on_time(read_arrivals(spark, source, "feed_actions", max_files), lateness)
    actions = feed.dropna(subset=["user_id", "post_id"]).filter(
        f"{IS_VIEW} OR {IS_LIKE}"
    )
    batch_fn = partial(close_views, reach=reach, lateness=lateness, output=output)
    return start_recorded(for_each_batch(actions, batch_fn), output, every, lateness)
