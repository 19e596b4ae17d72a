"""Test the streaming jobs one input file at a time, stopping and restarting the query after each file."""

import os
import random
import time
from collections import Counter
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyard.functions.time import EPOCH
from tallyard.sources.files import read_if_present
from tallyard.streaming import alerts, experiments, ingest, likes, profiles, silence
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    list_parquet_files,
    corrupt_files,
    stored,
    write_rows,
    write_tables,
)

HOUR = timedelta(hours=1)
SECOND = timedelta(seconds=1)


class StreamSourceDir:
    """A streaming source directory that receives rows of a raw table as Parquet files."""

    def __init__(self, base_dir: Path, table: str) -> None:
        self.folder = base_dir / "inbox" / table
        self.table = table
        self.numbers = count()
        self.folder.mkdir(parents=True)
        self.path = str(self.folder)

    def deliver(self, *rows: tuple) -> None:
        file_index = next(self.numbers)
        write_rows(self.folder / f"{file_index}.parquet", self.table, rows)
        # The file source orders files by modification time, which could tie for files written in quick succession.
        os.utime(self.folder / f"{file_index}.parquet", (time.time() + file_index,) * 2)


def make_action_row(event_id, user_id, ts, received_at=None, kind="view"):
    return (
        event_id,
        user_id,
        1,
        kind,
        at(f"01-01 {ts}"),
        at(f"01-01 {received_at or ts}"),
    )


def count_state_rows(query) -> int:
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


@pytest.fixture
def with_replay(monkeypatch):
    """Return a runner that fails a job after a batch is processed but before it is committed, then restarts it."""

    def run(start_job, module, handler_name: str, fail_at_batch: int = 0) -> None:
        original_handler = getattr(module, handler_name)
        batch_counter = count()

        def process_then_fail(*args, **kwargs):
            original_handler(*args, **kwargs)
            if next(batch_counter) == fail_at_batch:
                raise ConnectionError("lost the cluster")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost the cluster"
        ):
            patch.setattr(module, handler_name, process_then_fail)
            start_job().awaitTermination()
        start_job().awaitTermination()

    return run


def test_ingest_skips_files_outside_batch_arrival_hours(spark, tmp_path):
    source = StreamSourceDir(tmp_path, "feed_actions")
    source.deliver(make_action_row(1, 1, "08:00"))
    ingest.stream_feed_ingest(spark, source.path, str(tmp_path)).awaitTermination()
    (existing_file,) = list_parquet_files(tmp_path)
    # Corrupt the file so that the job fails if it reads it.
    existing_file.write_text("not Parquet")
    source.deliver(make_action_row(2, 1, "08:00", "09:00"))
    ingest.stream_feed_ingest(spark, source.path, str(tmp_path)).awaitTermination()
    assert len(list_parquet_files(tmp_path)) == 2


def test_ingest_reads_batch_only_twice(spark, tmp_path):
    source = StreamSourceDir(tmp_path, "feed_actions")
    source.deliver(
        *[
            make_action_row(event_id, event_id % 5 or None, "10:00")
            for event_id in range(20)
        ]
    )
    query = ingest.stream_feed_ingest(spark, source.path, str(tmp_path))
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2 * 20


def test_ingest_partitions_edge_case_rows_and_batches_by_arrival_hours(
    large_spark, tmp_path
):
    source = StreamSourceDir(tmp_path, "feed_actions")
    base_hour = (at("01-01") - EPOCH) // HOUR
    null_id = make_action_row(None, 1, "08:00")
    null_arrival = (2, 1, 1, "view", at("01-01 08:00"), None)
    valid = [
        make_action_row(1, 1, "08:00", "10:30"),
        make_action_row(1, 2, "08:00"),
        null_id,
        null_id,
        null_arrival,
    ]
    invalid = [make_action_row(3, None, "08:00", "12:00")] * 2 + [
        (4, 1, 1, "view", datetime.max, at("01-01 11:00"))
    ]
    for rows in (
        [],
        valid,
        invalid,
        [null_id, make_action_row(1, 3, "09:00"), *invalid],
    ):
        source.deliver(*rows)
        ingest.stream_feed_ingest(
            large_spark, source.path, str(tmp_path)
        ).awaitTermination()

    def count_written_rows(table: str, *extra_columns: str) -> Counter:
        df = large_spark.read.parquet(str(tmp_path / table))
        assert df.columns == [
            "event_id",
            "user_id",
            "post_id",
            "action_type",
            "ts",
            "received_at",
            *extra_columns,
            "span",
        ]
        return Counter(map(tuple, df.select("event_id", "user_id", "span").collect()))

    first_span, last_span, invalid_span = (
        f"{base_hour + lo}to{base_hour + hi}" for lo, hi in ((8, 10), (8, 9), (11, 12))
    )
    expected = [
        (1, 1, first_span),
        (1, 2, first_span),
        (None, 1, first_span),
        (2, 1, first_span),
        (None, 1, last_span),
    ]
    assert count_written_rows("feed_actions.parquet", "event_date") == Counter(expected)
    assert count_written_rows("quarantine", "status", "received_date") == Counter(
        [(3, None, invalid_span), (4, 1, invalid_span)]
    )


def test_view_is_published_once_after_attribution_window_closes(
    spark, tmp_path, with_replay
):
    source = StreamSourceDir(tmp_path, "feed_actions")

    def start_job():
        return likes.stream_liked_views(spark, source.path, str(tmp_path))

    def collect_published_views():
        views_df = read_if_present(
            spark, str(tmp_path / "views"), "event_id bigint, liked_at timestamp_ntz"
        )
        return sorted(views_df.collect())

    late_view = make_action_row(2, 1, "10:00", "11:00")
    out_of_window_view = make_action_row(3, 1, "09:59:59", "10:30")
    source.deliver(
        make_action_row(1, 1, "10:10", kind="like"), out_of_window_view, late_view
    )
    start_job().awaitTermination()
    source.deliver(late_view, make_action_row(4, 2, "11:10"))
    with_replay(start_job, likes, "close_views")
    assert collect_published_views() == [(3, None)]
    source.deliver(make_action_row(5, 2, "11:10:00.000001", kind="like"))
    start_job().awaitTermination()
    assert collect_published_views() == [(2, at("01-01 10:10")), (3, None)]
    assert {
        row["event_id"]
        for row in stored(spark, tmp_path, "open_actions")
        if row["batch_id"] == 2
    } == {1, 4, 5}


def test_alerts_cover_empty_hours_and_are_idempotent_on_replay(
    large_spark, tmp_path, with_replay
):
    source = StreamSourceDir(tmp_path, "message_actions")

    def start_job():
        return alerts.stream_alerts(large_spark, source.path, str(tmp_path))

    def deliver_messages(hours):
        source.deliver(
            *[(hour, 1, 2, *[at("01-01") + hour * HOUR] * 2) for hour in hours]
        )

    def collect_queued_alerts():
        outbox = stored(large_spark, tmp_path, "outbox")
        return sorted(
            (row["metric"], row["bucket_start"], row["value"]) for row in outbox
        )

    outage_alerts = [
        (metric, at("01-02 06:00"), 0) for metric in ("messages", "senders")
    ]
    deliver_messages([*range(30), 32])
    with_replay(start_job, alerts, "score_closed_hours", fail_at_batch=1)
    assert collect_queued_alerts() == outage_alerts
    deliver_messages(range(33, 40))
    start_job().awaitTermination()
    assert collect_queued_alerts() == outage_alerts
    history = sorted(
        (row["bucket_start"], row["messages"])
        for row in stored(large_spark, tmp_path, "history")
    )
    assert history == [
        (at("01-01") + hour * HOUR, int(hour not in (30, 31))) for hour in range(38)
    ]


@pytest.mark.parametrize(
    ("job", "log", "table"),
    [
        (alerts.stream_alerts, "message_actions", "outbox"),
    ],
)
def test_batch_boundaries_do_not_change_result(large_spark, tmp_path, job, log, table):
    source = StreamSourceDir(tmp_path, log)
    events = sorted(
        generate_edge_case_tables(seed=2, users=20)[log], key=lambda row: row[-1]
    )
    for chunk in range(4):
        source.deliver(
            *events[len(events) * chunk // 4 : len(events) * (chunk + 1) // 4]
        )

    def run_job(output_dir: Path, **options):
        job(large_spark, source.path, str(output_dir), **options).awaitTermination()
        return [
            row | {"queued_at": None} for row in stored(large_spark, output_dir, table)
        ]

    single_batch_rows = run_job(tmp_path / "at_once")
    assert single_batch_rows
    assert_same_rows(run_job(tmp_path / "file_by_file", max_files=1), single_batch_rows)


def test_earlier_visit_overwrites_all_first_touch_fields(spark, tmp_path, with_replay):
    source = StreamSourceDir(tmp_path, "visits")

    def start_job():
        return profiles.stream_user_profiles(spark, source.path, str(tmp_path))

    visit = (10, 1, at("02-01"), None, "search", "phone")
    source.deliver(
        visit,
        visit,
        (11, 2, at("02-01"), None, "social", "tablet"),
        (12, None, at("02-01")),
    )
    start_job().awaitTermination()
    source.deliver(
        visit,
        (14, 1, at("01-01"), None, "video", "phone"),
        (13, 1, at("01-01"), None, None, "tv"),
    )
    with_replay(start_job, profiles, "upsert_visits")
    source.deliver(visit)
    start_job().awaitTermination()
    assert sorted(profiles.read_profiles(spark, str(tmp_path)).collect()) == [
        (1, 13, at("01-01"), None, "tv", at("02-01"), 3),
        (2, 11, at("02-01"), "social", "tablet", at("02-01"), 1),
    ]


def test_small_batch_writes_only_changed_profiles_until_compaction(
    spark, tmp_path, monkeypatch, with_replay
):
    monkeypatch.setattr(profiles, "BATCHES_PER_BASE", 3)
    source = StreamSourceDir(tmp_path, "visits")
    table_dir = tmp_path / "profiles"

    def start_job():
        return profiles.stream_user_profiles(spark, source.path, str(tmp_path))

    source.deliver(*[(user_id, user_id, at("02-01")) for user_id in range(2000)])
    start_job().awaitTermination()
    initial_files = list_parquet_files(table_dir)
    source.deliver((-1, 7, at("02-02")))
    start_job().awaitTermination()
    assert initial_files < list_parquet_files(table_dir)
    assert (
        spark.read.parquet(
            *map(str, list_parquet_files(table_dir) - initial_files)
        ).count()
        == 1
    )

    for visit_id in (-2, -3):
        source.deliver((visit_id, 7, at("02-02")))
        with_replay(start_job, profiles, "upsert_visits")
    assert len(stored(spark, table_dir, "base")) == 2000
    visit_counts = dict(
        profiles.read_profiles(spark, str(tmp_path))
        .select("user_id", "visit_count")
        .collect()
    )
    assert visit_counts == dict.fromkeys(range(2000), 1) | {7: 4}


def test_experiment_totals_update_after_each_batch(spark, tmp_path, with_replay):
    source = StreamSourceDir(tmp_path, "purchases")
    tables_dir = write_tables(
        tmp_path / "tables",
        experiments=[
            ("trial", "shop", at("01-01"), at("03-01"), "A", [("A", 1), ("B", 1)])
        ],
        assignments=[
            (user_id, "trial", arm, at("01-02")) for user_id, arm in enumerate("AAB")
        ],
    )

    def start_job():
        return experiments.stream_experiment_monitor(
            spark, source.path, tables_dir, str(tmp_path)
        )

    def collect_totals():
        return sorted(
            row[1:]
            for row in experiments.read_current_totals(spark, str(tmp_path)).collect()
        )

    order = (1, 0, at("02-01"), Decimal("10.50"))
    arm_b_totals = ("B", 1, 0, 0, 0, 0)
    source.deliver(
        order, order, (2, 1, at("01-01"), Decimal(5)), (3, 2, at("02-01"), Decimal(-5))
    )
    start_job().awaitTermination()
    assert collect_totals() == [("A", 2, 1, 1, Decimal("10.50"), 0.5), arm_b_totals]
    source.deliver(order, (4, 0, at("01-02"), Decimal(1)))
    with_replay(start_job, experiments, "add_purchases")
    assert collect_totals() == [("A", 2, 1, 2, Decimal("11.50"), 0.5), arm_b_totals]


def get_read_metrics(query) -> tuple[int, int, int]:
    """Return the input rows, state store lookups and state store bytes scanned for the only non-empty batch."""
    (batch_progress,) = [
        progress for progress in query.recentProgress if progress.numInputRows
    ]
    (metrics,) = [operator.customMetrics for operator in batch_progress.stateOperators]
    return (
        batch_progress.numInputRows,
        metrics["rocksdbGetCount"],
        metrics["rocksdbTotalBytesReadThroughIterator"],
    )


@pytest.mark.parametrize("table", ["visits", "purchases"])
def test_out_of_order_batch_reads_do_not_grow_with_history_size(
    large_spark, tmp_path, table
):
    def make_row(row_id: int) -> tuple:
        extra_fields = (Decimal(1),) if table == "purchases" else ()
        return (
            row_id,
            row_id % 3 and row_id,
            at("01-01") + row_id * 7919 % 1400 * HOUR,
            *extra_fields,
        )

    tables_dir = write_tables(
        tmp_path / "tables",
        experiments=[("trial", "shop", at("01-01"), at("03-01"), "A", [("A", 1)])],
        assignments=[(user_id, "trial", "A", at("01-01")) for user_id in range(20_100)],
    )
    rows = random.Random(0).sample(
        [make_row(row_id) for row_id in range(20_100)], 20_100
    )
    read_metrics = []
    for history_size in (2000, 20_000):
        output_dir = tmp_path / str(history_size)
        source = StreamSourceDir(output_dir, table)
        for batch_rows in (
            rows[100 : 100 + history_size],
            [*rows[:150], *rows[:1] * 5000],
        ):
            corrupt_files(source.folder.iterdir())
            source.deliver(*batch_rows)
            if table == "visits":
                query = profiles.stream_user_profiles(
                    large_spark, source.path, str(output_dir)
                )
            else:
                query = experiments.stream_experiment_monitor(
                    large_spark, source.path, tables_dir, str(output_dir)
                )
            query.awaitTermination()
        read_metrics.append(get_read_metrics(query))
        expected = (
            len({user_id for _, user_id, *_ in rows[: 100 + history_size]}),
            100 + history_size,
        )
        if table == "visits":
            totals_df = profiles.read_profiles(large_spark, str(output_dir)).selectExpr(
                "count(*)", "sum(visit_count)"
            )
        else:
            totals_df = experiments.read_current_totals(
                large_spark, str(output_dir)
            ).select("buyers", "orders")
        assert totals_df.collect() == [expected]
    (rows_read, lookups, bytes_scanned), large_history_metrics = read_metrics
    assert (rows_read, bytes_scanned) == (5150, 0) and 150 <= lookups < 1000
    assert large_history_metrics == read_metrics[0]


def collect_silence_alerts(spark, output_dir: Path) -> list:
    outbox_df = read_if_present(
        spark, str(output_dir / "outbox"), "log_name string, silent_since timestamp_ntz"
    )
    return sorted(outbox_df.collect())


def test_silence_alert_fires_once_during_outage(spark, tmp_path, with_replay):
    feed = StreamSourceDir(tmp_path, "feed_actions")
    messages = StreamSourceDir(tmp_path, "message_actions")

    def start_job():
        return silence.stream_silence_alerts(
            spark, feed.path, messages.path, str(tmp_path)
        )

    feed.deliver(make_action_row(1, 1, "10:00"), make_action_row(2, 1, "11:00"))
    messages.deliver((1, 1, 2, at("01-01 10:00"), at("01-01 10:00")))
    start_job().awaitTermination()
    assert collect_silence_alerts(spark, tmp_path) == []

    outage_alerts = [("message_actions", at("01-01 10:00"))]
    feed.deliver(make_action_row(3, 1, "11:01"))
    with_replay(start_job, silence, "watch_batch")
    assert collect_silence_alerts(spark, tmp_path) == outage_alerts
    assert len(list_parquet_files(tmp_path / "outbox")) == 1

    feed.deliver(make_action_row(4, 1, "12:00"), make_action_row(5, 1, "13:30"))
    messages.deliver((2, 1, 2, at("01-01 13:00"), at("01-01 13:00")))
    start_job().awaitTermination()
    assert collect_silence_alerts(spark, tmp_path) == [
        ("feed_actions", at("01-01 12:00")),
        *outage_alerts,
    ]


def test_running_query_alerts_when_all_sources_are_idle(spark, tmp_path):
    feed = StreamSourceDir(tmp_path, "feed_actions")
    messages = StreamSourceDir(tmp_path, "message_actions")
    last_seen_at = datetime.now(UTC).replace(tzinfo=None) - 2 * HOUR
    feed.deliver((1, 1, 1, "view", last_seen_at, last_seen_at))
    messages.deliver((1, 1, 2, last_seen_at, last_seen_at))
    query = silence.stream_silence_alerts(
        spark, feed.path, messages.path, str(tmp_path), every=SECOND
    )
    try:
        deadline = time.monotonic() + 90
        while (
            query.isActive
            and len(collect_silence_alerts(spark, tmp_path)) < 2
            and time.monotonic() < deadline
        ):
            time.sleep(0.5)
    finally:
        query.stop()
    assert collect_silence_alerts(spark, tmp_path) == [
        ("feed_actions", last_seen_at),
        ("message_actions", last_seen_at),
    ]
