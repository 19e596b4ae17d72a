"""Erasure removes only the requested accounts' data and can resume after a failure at any point."""

import shutil
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tallyard.plans.quality.erasure import ErasureError, erase_accounts
from tallyard.sources.rewrites import PartitionRewriter
from tallyard.sources.warehouse import Warehouse
from tests.support import list_parquet_files, write_rows

GONE, ALSO_GONE = 666, 777
FEED_ROWS_BY_DAY = {
    1: [(1, 1), (1, 1), (2, GONE), (3, None)],
    2: [(4, GONE), (5, ALSO_GONE)],
    3: [(6, 1)],
}
MESSAGE_ROWS_BY_DAY = {
    1: [
        (7, 1, GONE),
        (7, 1, GONE),
        (8, GONE, ALSO_GONE),
        (9, None, ALSO_GONE),
        (10, 1, None),
        (11, 1, 2),
    ]
}
REMAINING_FEED_ROWS = Counter([(1, 1), (1, 1), (3, None), (6, 1)])
REMAINING_FEED_ROWS += Counter(
    [(7, 1, None), (7, 1, None), (9, None, None), (10, 1, None), (11, 1, 2)]
)
EXPECTED_AUDIT = [
    ("feed_actions", date(2024, 1, 1), 4, 1, 0),
    ("feed_actions", date(2024, 1, 2), 2, 2, 0),
    ("message_actions", date(2024, 1, 1), 6, 1, 3),
]


def write_logs(base_dir: Path, subpartition: str = "") -> str:
    for table, rows_by_day in (
        ("feed_actions", FEED_ROWS_BY_DAY),
        ("message_actions", MESSAGE_ROWS_BY_DAY),
    ):
        for day, rows in rows_by_day.items():
            write_rows(
                base_dir
                / f"logs/{table}.parquet/event_date=2024-01-0{day}/{subpartition}part-0.parquet",
                table,
                rows,
            )
    return str(base_dir / "logs")


def write_erasure_request(base_dir: Path, *user_ids: int | None) -> str:
    path = base_dir / f"request-{user_ids[0]}.parquet"
    pq.write_table(pa.table({"user_id": pa.array(user_ids, pa.int64())}), path)
    return str(path)


def count_ids_in_all_files(logs_dir: str) -> Counter:
    """Count log rows by their ID columns across all Parquet files in a directory tree, including staging files."""
    rows = [
        row
        for path in list_parquet_files(Path(logs_dir))
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
    id_columns = "event_id", "message_id", "user_id", "receiver_id"
    return Counter(
        tuple(row[name] for name in id_columns if name in row)
        for row in rows
        if "user_id" in row
    )


@pytest.mark.parametrize("below", ["", "span=5to7/"])
def test_erasure_rewrites_only_affected_partitions_and_is_idempotent(
    large_spark, tmp_path, below
):
    logs_dir = write_logs(tmp_path, below)
    request_path = write_erasure_request(tmp_path, GONE, GONE, ALSO_GONE, None)
    unaffected_files = list_parquet_files(
        tmp_path / "logs/feed_actions.parquet/event_date=2024-01-03"
    )
    assert (
        sorted(erase_accounts(large_spark, logs_dir, request_path).collect())
        == EXPECTED_AUDIT
    )
    files = list_parquet_files(tmp_path / "logs/feed_actions.parquet")
    assert (
        count_ids_in_all_files(logs_dir) == REMAINING_FEED_ROWS
        and unaffected_files < files
    )
    assert (
        sorted(erase_accounts(large_spark, logs_dir, request_path).collect())
        == EXPECTED_AUDIT
    )
    assert list_parquet_files(tmp_path / "logs/feed_actions.parquet") == files
    assert (
        Warehouse(large_spark, logs_dir, verify=True).table("feed_actions").count() == 4
    )


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_erasure_audits_each_date_once_and_removes_emptied_subpartitions(
    request, tmp_path, session
):
    logs_dir = write_logs(tmp_path, "span=5to7/")
    fully_erased_file = (
        tmp_path
        / "logs/feed_actions.parquet/event_date=2024-01-01/span=8to9/part-0.parquet"
    )
    write_rows(
        fully_erased_file, "feed_actions", [(1, GONE), (None, GONE), (None, GONE)]
    )
    messages_dir = tmp_path / "logs/message_actions.parquet"
    write_rows(
        messages_dir / "event_date=0001-01-01/span=5to7/part-0.parquet",
        "message_actions",
        [(12, None, GONE)] * 2,
    )
    write_rows(
        messages_dir / "event_date=2024-01-02/span=5to7/part-0.parquet",
        "message_actions",
        [],
    )
    audit_df = erase_accounts(
        request.getfixturevalue(session),
        logs_dir,
        write_erasure_request(tmp_path, GONE, ALSO_GONE, None),
    )
    extra_audit_rows = [
        ("feed_actions", date(2024, 1, 1), 7, 4, 0),
        ("message_actions", date(1, 1, 1), 2, 0, 2),
    ]
    assert sorted(audit_df.collect()) == sorted(EXPECTED_AUDIT[1:] + extra_audit_rows)
    assert count_ids_in_all_files(logs_dir) == REMAINING_FEED_ROWS + Counter(
        {(12, None, None): 2}
    )


def test_empty_request_is_noop(spark, tmp_path):
    logs_dir = write_logs(tmp_path)
    files = list_parquet_files(tmp_path / "logs")
    pq.write_table(
        pa.table({"user_id": pa.array([], pa.int64())}), tmp_path / "nobody.parquet"
    )
    assert (
        erase_accounts(spark, logs_dir, str(tmp_path / "nobody.parquet")).collect()
        == []
    )
    assert list_parquet_files(tmp_path / "logs") == files


def test_step_scans_source_and_staged_rows_twice_and_skips_other_logs(
    spark, tmp_path, plans_run
):
    erase_accounts(
        spark, write_logs(tmp_path), write_erasure_request(tmp_path, GONE), max_steps=1
    )
    scans = [
        line
        for plan in plans_run
        for line in plan.splitlines()
        if "FileScan parquet" in line
    ]
    dir_names = "feed_actions.parquet", "staged_rows", "message_actions.parquet"
    assert [sum(dir_name in scan for scan in scans) for dir_name in dir_names] == [
        2,
        2,
        0,
    ]


def test_separate_requests_match_combined_request_and_preserve_undeclared_columns(
    spark, tmp_path
):
    logs_dir = write_logs(tmp_path)
    partition_dir = tmp_path / "logs/feed_actions.parquet/event_date=2024-01-01"
    pq.write_table(
        pa.table({"event_id": [12], "user_id": [1], "screen": ["home"]}),
        partition_dir / "part-1.parquet",
    )
    for user_id in (ALSO_GONE, GONE):
        erase_accounts(spark, logs_dir, write_erasure_request(tmp_path, user_id))
    assert count_ids_in_all_files(logs_dir) == REMAINING_FEED_ROWS + Counter([(12, 1)])
    assert spark.read.parquet(str(partition_dir)).filter("screen = 'home'").count() == 1


@pytest.mark.parametrize(
    "fatal_write", ["staged_rows", "feed_actions.parquet", "reports/step="]
)
def test_erasure_resumes_after_failed_run(spark, tmp_path, monkeypatch, fatal_write):
    logs_dir = write_logs(tmp_path)
    request_path = write_erasure_request(tmp_path, GONE, ALSO_GONE)
    original_write = DataFrameWriter.parquet

    def write_then_fail(writer, path):
        original_write(writer, path)
        if fatal_write in path:
            if fatal_write.endswith(".parquet"):
                # Worst case: the old partition is deleted before its replacement is committed.
                shutil.rmtree(f"{path}/event_date=2024-01-01")
            raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DataFrameWriter, "parquet", write_then_fail)
        erase_accounts(spark, logs_dir, request_path)
    assert (
        sorted(erase_accounts(spark, logs_dir, request_path).collect())
        == EXPECTED_AUDIT
    )
    assert count_ids_in_all_files(logs_dir) == REMAINING_FEED_ROWS


def test_row_count_mismatch_leaves_partitions_unchanged(spark, tmp_path, monkeypatch):
    logs_dir = write_logs(tmp_path)
    original_stage = PartitionRewriter.stage
    files = list_parquet_files(tmp_path / "logs")
    monkeypatch.setattr(
        PartitionRewriter,
        "stage",
        lambda rewriter, old, new, report: original_stage(
            rewriter, old, new.distinct(), report
        ),
    )
    with pytest.raises(ErasureError, match="do not add up"):
        erase_accounts(spark, logs_dir, write_erasure_request(tmp_path, GONE))
    assert files <= list_parquet_files(tmp_path / "logs")


def test_rejects_logs_not_partitioned_by_event_date(spark, tmp_path):
    write_rows(tmp_path / "feed_actions.parquet", "feed_actions", FEED_ROWS_BY_DAY[1])
    with pytest.raises(ErasureError, match="no folder of an event_date"):
        erase_accounts(spark, str(tmp_path), write_erasure_request(tmp_path, GONE))
