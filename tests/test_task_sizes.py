"""Test that task count scales with log size and task size stays bounded, regardless of the shuffle partition setting."""

import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tallyard.jobs import get_all_jobs
from tallyard.operators import joins
from tallyard.operators.joins import repartition_with_salt
from tallyard.sources import warehouse
from tests.support import assert_same_rows, at, run_reference_query, write_tables
from tests.test_plans import get_physical_plan

TASK_ROWS = 500


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(joins, "_TASK_ROWS", TASK_ROWS, raising=False)


@pytest.fixture(scope="module")
def log_dir(tmp_path_factory):
    """Write logs sized for 20 tasks each. One user has 10% of the rows, and some user IDs are unknown or null."""
    actions = []
    for event_id in range(9_000):
        user_id, ts = event_id % 997 or None, at("02-01") + timedelta(
            seconds=event_id * 20
        )
        action = (
            event_id,
            user_id if event_id % 10 else 1,
            event_id * 7 % 4_000,
            "view" if event_id % 7 else "like",
            ts,
        )
        actions += [action] * (1 + (event_id % 9 == 0))
    messages = [
        (event_id, user_id, event_id % 89, ts)
        for event_id, user_id, _, _, ts in actions
    ]
    tables = {
        "feed_actions": actions,
        "message_actions": messages,
        "app_users": [(user_id,) for user_id in range(900)],
    }
    return write_tables(tmp_path_factory.mktemp("log"), **tables)


@pytest.fixture
def divisible_dir(log_dir, tmp_path, monkeypatch):
    """Rewrite each log as one file with small row groups, many times larger than a pre-shuffle scan partition."""
    monkeypatch.setattr(warehouse, "_SCAN_BYTES", 8_192, raising=False)
    tables_dir = write_tables(tmp_path)
    for name in ("feed_actions", "message_actions", "app_users"):
        pq.write_table(
            pq.read_table(f"{log_dir}/{name}.parquet"),
            f"{tables_dir}/{name}.parquet",
            row_group_size=100,
        )
    return tables_dir


def max_rows_per_task(df, task_id_col=None, row_count_col=None) -> int:
    by_task = df.groupBy(spark_partition_id() if task_id_col is None else task_id_col)
    return (
        by_task.agg(F.sum(row_count_col or lit(1)).alias("rows"))
        .agg(F.max("rows"))
        .first()[0]
    )


def test_keys_exceeding_task_size_are_salted_regardless_of_row_share(large_spark):
    num_users, rows_per_user = 16, 4 * TASK_ROWS
    log_df = large_spark.range(num_users * rows_per_user).select(
        col("id").alias("event_id"), (col("id") % num_users).alias("user_id")
    )
    salted_df = repartition_with_salt(log_df, "user_id", "event_id")
    assert max_rows_per_task(salted_df) < 3 * TASK_ROWS
    assert salted_df.count() == num_users * rows_per_user


@pytest.mark.parametrize("job", ["dashboard_refresh", "segment_metric_series"])
def test_aggregation_shuffle_partitions_scale_with_log_size(
    large_spark, log_dir, monkeypatch, job
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    result_df = get_all_jobs()[job](large_spark, log_dir)
    (plan,) = [
        plan
        for plan in (*plans, get_physical_plan(result_df))
        if joins.SALT_COLUMN in plan
    ]
    assert min(map(int, re.findall(r"Exchange .*, (\d+)\), [A-Z_]+", plan))) >= 20
    assert large_spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert_same_rows(result_df, run_reference_query(job, log_dir))


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_action_enrichment_task_size_is_bounded(request, log_dir, session):
    enriched_df = get_all_jobs()["enrich_feed_actions"](
        request.getfixturevalue(session), log_dir
    )
    assert max_rows_per_task(enriched_df) < 2 * TASK_ROWS
    assert_same_rows(enriched_df, run_reference_query("enrich_feed_actions", log_dir))


@pytest.mark.parametrize(
    "job",
    [
        "enrich_feed_actions",
        "dashboard_refresh",
        "segment_metric_series",
    ],
)
def test_shuffle_map_task_size_is_bounded(large_spark, divisible_dir, monkeypatch, job):
    captured_dfs = []
    original_applied = joins.SaltedLayout.applied

    def capture_input_and_apply(layout, log_df, *args):
        captured_dfs.append(log_df)
        return original_applied(layout, log_df, *args)

    monkeypatch.setattr(joins.SaltedLayout, "applied", capture_input_and_apply)
    original_conf = large_spark.conf.getAll
    assert_same_rows(
        get_all_jobs()[job](large_spark, divisible_dir),
        run_reference_query(job, divisible_dir),
    )
    (log_df,) = captured_dfs
    assert max_rows_per_task(log_df) < 2 * TASK_ROWS
    assert large_spark.conf.getAll == original_conf


def test_for_shuffle_respects_smaller_session_max_partition_bytes(spark, divisible_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    tables = warehouse.Warehouse(session, divisible_dir)
    num_partitions = tables.table("feed_actions").rdd.getNumPartitions()
    assert tables.for_shuffle("feed_actions").rdd.getNumPartitions() == num_partitions


def test_for_shuffle_inherits_session_filesystem_config(spark, divisible_dir):
    session = spark.newSession()
    session.conf.set("fs.viewfs.impl.disable.cache", "true")
    session.conf.set("fs.viewfs.mounttable.logs.link./raw", f"file://{divisible_dir}")
    log_df = warehouse.Warehouse(session, "viewfs://logs/raw").for_shuffle(
        "feed_actions"
    )
    assert log_df.count() == 10_000
    assert max_rows_per_task(log_df) < 2 * TASK_ROWS
