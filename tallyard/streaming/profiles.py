"""Incrementally maintain each user's first and last visit from a stream of out-of-order visits."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tallyard.functions.metrics import HAS_USER
from tallyard.operators.reshape import union_all
from tallyard.sources.sinks import OutputDirectory
from tallyard.streaming.ledger import SnapshotTable
from tallyard.streaming.repeats import deduplicate_stream, start_dedup_query
from tallyard.streaming.running import for_each_batch, read_arrivals

# Compaction interval in batches. Changes are merged on read until they are compacted into the base table.
BATCHES_PER_BASE = 32

_FIRST_VISIT_COLUMNS = ("first_ts", "first_visit_id", "channel", "device")
_PROFILE_SCHEMA = (
    "user_id bigint, first_visit_id bigint, first_ts timestamp_ntz, channel string, device string, "
    "last_ts timestamp_ntz, visit_count bigint"
)


def merge_profiles(partial_profiles: DataFrame) -> DataFrame:
    """Merge partial profiles built from disjoint sets of visits.

    All first-visit columns come from the earliest visit, including null values.
    """
    merged = partial_profiles.groupBy("user_id").agg(
        F.min(struct(*_FIRST_VISIT_COLUMNS)).alias("first"),
        F.max("last_ts").alias("last_ts"),
        F.sum("visit_count").alias("visit_count"),
    )
    return merged.select("*", "first.*").select(*partial_profiles.columns)


def upsert_visits(unseen: DataFrame, batch_id: int, output: OutputDirectory) -> None:
    """Write the profile changes for a batch of new visits, periodically compacting them into a new base snapshot.

    Each batch overwrites only its own changes, and a new base is written alongside the previous one, so replays
    are idempotent and a crash at any point loses no data.
    """
    bases, changes = _get_profile_snapshots(unseen.sparkSession, output.folder)
    changes.write(merge_profiles(_visits_to_profiles(unseen)), batch_id)
    generation, batches_since_base = divmod(batch_id + 1, BATCHES_PER_BASE)
    if not batches_since_base:
        bases.write(_apply_changes(bases, generation - 1, changes), generation)


def read_profiles(spark: SparkSession, target: str) -> DataFrame:
    """Read the current profiles from the target directory."""
    bases, changes = _get_profile_snapshots(spark, target)
    return _apply_changes(bases, max(bases.batch_ids(), default=0), changes)


def stream_user_profiles(
    spark: SparkSession,
    source: str,
    target: str,
    every: timedelta | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start a query that maintains ``profiles``, accepting arbitrarily late visits and deduplicating across batches.

    Each batch looks up only its own visits and writes only the affected users. Read the table with
    :func:`read_profiles`.
    """
    output = OutputDirectory(spark, target, "stream_user_profiles")
    visits = read_arrivals(spark, source, "visits", max_files).filter(HAS_USER)
    new_visits = deduplicate_stream(
        visits.select("visit_id", "user_id", "ts", "channel", "device")
    )
    return start_dedup_query(
        for_each_batch(new_visits, partial(upsert_visits, output=output)), output, every
    )


def _get_profile_snapshots(
    spark: SparkSession, target: str
) -> tuple[SnapshotTable, SnapshotTable]:
    bases = SnapshotTable(spark, f"{target}/profiles/base", _PROFILE_SCHEMA)
    return bases, SnapshotTable(
        spark, f"{target}/profiles/changes", _PROFILE_SCHEMA, turns=BATCHES_PER_BASE
    )


def _apply_changes(
    bases: SnapshotTable, generation: int, changes: SnapshotTable
) -> DataFrame:
    pending_changes = [
        changes.of_batch(i)
        for i in changes.batch_ids()
        if i >= generation * BATCHES_PER_BASE
    ]
    return merge_profiles(union_all([bases.of_batch(generation), *pending_changes]))


def _visits_to_profiles(visits: DataFrame) -> DataFrame:
    """Convert each visit to a single-visit profile."""
    return visits.select(
        "user_id",
        col("visit_id").alias("first_visit_id"),
        col("ts").alias("first_ts"),
        "channel",
        "device",
        col("ts").alias("last_ts"),
        lit(1).alias("visit_count"),
    )
