"""Tests for logs partitioned by user, either repartitioned within a job or persisted as bucketed tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyard.functions.metrics import DistinctCount
from tallyard.jobs import get_all_jobs
from tallyard.operators import joins
from tallyard.operators.counting import MergeableCounts, count_distinct_ids
from tallyard.operators.joins import SALT_COLUMN, enrich, repartition_with_salt
from tallyard.plans.reporting.snapshots import snapshot_by_user
from tallyard.sources.buckets import read_buckets, write_buckets
from tests.support import (
    assert_same_rows,
    at,
    list_parquet_files,
    collect_rows,
    run_reference_query,
)
from tests.test_plans import get_physical_plan
from tests.test_skew import largest_partition_share

EVENTS_SCHEMA = "event_id bigint, user_id bigint, post_id bigint"


@pytest.fixture(scope="module")
def events(large_spark):
    """Return skewed events: one user has a third of the rows and a sixth have a null user. Each row appears twice."""
    event_id = col("id") % 12_000
    user_id = when(event_id % 3 == 0, 7).when(event_id % 6 != 1, event_id % 500)
    post_id = event_id * 31 % 1000 - 200
    return (
        large_spark.range(24_000)
        .select(event_id, user_id, post_id)
        .toDF("event_id", "user_id", "post_id")
    )


@pytest.fixture(scope="module")
def bucketed(events, tmp_path_factory):
    table_dir = tmp_path_factory.mktemp("buckets") / "it's a log"
    write_buckets(events, str(table_dir), "user_id", "event_id", buckets=16)
    assert len(list_parquet_files(table_dir)) == 16
    return read_buckets(events.sparkSession, str(table_dir), EVENTS_SCHEMA)


@pytest.fixture(scope="module")
def snapshot_dir(large_spark, sample_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("snapshot"))
    snapshot_by_user(large_spark, sample_dir, buckets=4, target=output_dir)
    return output_dir


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_bucketed_and_salted_joins_match_plain_join(events, bucketed, how):
    users_df = events.sparkSession.range(300).select(
        col("id").alias("user_id"), F.hex("id").alias("name")
    )
    expected = Counter(events.join(users_df, "user_id", how).collect())
    for log_df in (bucketed, repartition_with_salt(events, "user_id", "event_id")):
        assert (
            Counter(
                enrich(log_df, users_df, ["user_id"], how).drop(SALT_COLUMN).collect()
            )
            == expected
        )
    plan_above_scan, _, users_plan = get_physical_plan(
        enrich(bucketed, users_df, ["user_id"], how)
    ).partition("Bucketed: true")
    assert (plan_above_scan.count("Exchange"), users_plan.count("Exchange")) == (0, 1)


def test_bucketing_spreads_hot_keys_and_colocates_duplicates(bucketed):
    users_df = bucketed.sparkSession.range(500).toDF("user_id")
    assert largest_partition_share(enrich(bucketed, users_df, ["user_id"])) < 0.13
    assert "Exchange" not in get_physical_plan(bucketed.distinct())
    assert bucketed.distinct().count() == 12_000


def test_mergeable_counts_of_deduplicated_rows_match_distinct_id_counts(events):
    metrics = {
        "events": DistinctCount("event_id", "post_id > 0"),
        "users": DistinctCount("user_id"),
        "posts": DistinctCount("post_id"),
    }
    keyed_df = events.withColumns(
        {"coarse": col("user_id") % 2, "fine": col("user_id") % 10}
    )
    aggregator = MergeableCounts(metrics, "event_id")
    aggregator, partial_counts = aggregator.settled(
        aggregator.of(keyed_df.distinct(), ["coarse", "fine"]), "user_id"
    )
    merged_df = aggregator.totals(
        aggregator.merged(partial_counts, ["coarse"]), ["coarse"]
    )
    assert_same_rows(
        merged_df, collect_rows(count_distinct_ids(keyed_df, ["coarse"], metrics))
    )


@pytest.mark.parametrize(
    ("job", "reaches"),
    [
        ("linearized_likes", r"Aggregate\(keys=\[experiment#\d+, user_id#\d+L\]"),
        (
            "pre_period_adjusted_test",
            r"Aggregate\(keys=\[experiment#\d+, user_id#\d+L\]",
        ),
        ("font_change_test", "CollectMetrics"),
        ("enrich_feed_actions", "Join"),
    ],
)
def test_jobs_process_bucketed_snapshot_without_shuffling_it(
    large_spark, sample_dir, snapshot_dir, monkeypatch, job, reaches
):
    plans = []
    original_write = DataFrameWriter.parquet
    original_hot_keys = joins.hot_keys

    def find_hot_keys_without_log_scan(facts, *args):
        assert not any(
            re.search("_(actions|events).parquet", path) for path in facts.inputFiles()
        )
        return original_hot_keys(facts, *args)

    def record_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(joins, "hot_keys", find_hot_keys_without_log_scan)
    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    result_df = get_all_jobs()[job](large_spark, snapshot_dir)
    (plan,) = [
        plan
        for plan in (*plans, get_physical_plan(result_df))
        if "Bucketed: true" in plan
    ]
    assert re.search(
        reaches, plan.partition("Bucketed: true")[0].rpartition("Exchange")[2]
    )
    assert_same_rows(result_df, run_reference_query(job, sample_dir))
