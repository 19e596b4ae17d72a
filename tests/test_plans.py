"""Tests on the physical plans of each batch job's writes and final result."""

import re
from collections import defaultdict
from contextvars import ContextVar
from functools import partial
from inspect import signature

import pytest
from pyspark.sql import DataFrameWriter

from tallyard.jobs import get_all_jobs
from tallyard.operators import joins
from tests.support import run_concurrently

BATCH_JOB_NAMES = [
    name
    for name, job in get_all_jobs().items()
    if list(signature(job).parameters)[1] == "data_dir"
]


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plans(spark, small_sample_dir):
    """Capture each job's physical plans (writes and result) and hot key detection calls, with auto-broadcast off."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    current_job = ContextVar("running")
    plans_by_job = defaultdict(str)
    original_write = DataFrameWriter.parquet

    def spy_on_write(writer, *args, **kwargs):
        plans_by_job[current_job.get()] += get_physical_plan(writer._df)
        original_write(writer, *args, **kwargs)

    def spy_on_hot_keys(facts, on, weight=None, original_hot_keys=joins.hot_keys):
        plans_by_job[
            current_job.get()
        ] += f"HotKeys {facts.semanticHash()} {' '.join(sorted(facts.inputFiles()))}\n"
        return original_hot_keys(facts, on, weight)

    def run_job(name):
        current_job.set(name)
        result_plan = get_physical_plan(get_all_jobs()[name](session, small_sample_dir))
        plans_by_job[name] += result_plan

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", spy_on_write)
        patch.setattr(joins, "hot_keys", spy_on_hot_keys)
        for future in run_concurrently(
            {name: partial(run_job, name) for name in BATCH_JOB_NAMES}
        ).values():
            future.result()
    return plans_by_job


def find_jobs_matching(plans: dict[str, str], pattern: str) -> set[str]:
    return {name for name, plan in plans.items() if re.search(pattern, plan)}


def find_table_scans(plan: str, table: str) -> list[str]:
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]
    assert scans
    return scans


def test_no_job_uses_cartesian_or_nested_loop_join(plans):
    assert not find_jobs_matching(plans, "CartesianProduct|BroadcastNestedLoopJoin")


def test_python_udfs_run_only_on_aggregated_data_in_arrow_batches(plans):
    assert not find_jobs_matching(plans, "EvalPython|InPandas")
    resampling_jobs = {"aa_test", "ctr_power_curve", "bootstrap_ctr_interval"}
    assert find_jobs_matching(plans, "InArrow") == resampling_jobs | {
        "adjusted_conversion_odds"
    }


def test_single_task_exact_percentiles_are_limited_to_replicates_or_calendar_rows(
    plans,
):
    assert find_jobs_matching(plans, r"\bpercentile\(") == {
        "bootstrap_ctr_interval",
        "hourly_views_forecast",
    }


@pytest.mark.parametrize(
    "job",
    [
        "daily_etl",
        "daily_report",
        "dashboard_refresh",
        "metric_alerts",
        "feed_ctr_ab_test",
    ],
)
def test_period_filter_is_pushed_down(plans, job):
    for scan in find_table_scans(plans[job], "feed_actions"):
        assert re.search(
            r"PushedFilters: \[[^]]*GreaterThanOrEqual\(ts,[^]]*LessThan\(ts,", scan
        )


@pytest.mark.parametrize(
    ("job", "log"),
    [
        ("dashboard_refresh", "feed_actions"),
        ("segment_metric_series", "feed_actions"),
        ("segment_iqr_anomalies", "feed_actions"),
        ("hourly_views_forecast", "feed_actions"),
        ("payment_funnel_ab_test", "shop_events"),
        ("feed_ctr_ab_test", "feed_actions"),
        ("font_change_test", "shop_events"),
    ],
)
def test_log_is_scanned_at_most_twice_including_hot_key_detection(plans, job, log):
    column_scans = [
        scan
        for scan in find_table_scans(plans[job], log)
        if "ReadSchema: struct<>" not in scan
    ]
    assert (
        len(column_scans)
        + len(set(re.findall(rf"HotKeys \S+ .*/{log}.parquet", plans[job])))
        <= 2
    )


@pytest.mark.parametrize("job", ["dashboard_refresh", "segment_metric_series"])
def test_deduplication_user_join_and_counts_share_one_shuffle(plans, job):
    plan_above_scan = re.split(r"FileScan .*_actions.parquet", plans[job])[0]
    *_, reduce_stage, map_stage = plan_above_scan.split("Exchange")
    assert re.match(rf" hashpartitioning\(user_id#\d+L, {joins.SALT_COLUMN}", map_stage)
    assert re.search(r"partial_count.*Join.*Aggregate", reduce_stage, re.DOTALL)
    assert "collect_set" not in plans[job]


@pytest.mark.parametrize("table", ["feed_actions", "app_users", "game_titles"])
def test_profiling_scans_each_table_once(plans, table):
    assert len(find_table_scans(plans["profile_columns"], table)) == 1


def test_sql_series_pushes_down_year_filter(plans):
    assert (
        sum(
            "GreaterThanOrEqual(l_shipdate" in scan
            for scan in find_table_scans(plans["sql_series"], "lineitem")
        )
        == 1
    )
