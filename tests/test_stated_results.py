"""Tests that every job with a reference SQL query returns the same rows as that query."""

from functools import partial

import pytest

from tallyard.jobs import get_all_jobs
from tests.support import (
    assert_same_rows,
    get_selected_test_params,
    collect_rows,
    run_concurrently,
    run_reference_query,
    get_sql_statements,
)

# Maps jobs with free-text or model output to the reference query that covers their remaining columns.
PARTIAL_REFERENCE_QUERIES = {
    "daily_report": "daily_report_figures",
    "segment_report_outbox": "segment_report_texts",
    "metric_alerts": "metric_incidents",
    "churn_risk_model": "churn_outcomes",
    "lifetime_value_forecast": "early_and_later_revenue",
    "agent_clusters": "clustered_agent_figures",
}
JOBS_WITH_REFERENCE_SQL = [
    name
    for name in get_all_jobs()
    if name in get_sql_statements() or name in PARTIAL_REFERENCE_QUERIES
]


def check(session, job: str, data_dir: str) -> None:
    expected = run_reference_query(PARTIAL_REFERENCE_QUERIES.get(job, job), data_dir)
    result_df = get_all_jobs()[job](session, data_dir)
    if job in PARTIAL_REFERENCE_QUERIES and expected:
        result_df = result_df.select(*expected[0])
    assert_same_rows(collect_rows(result_df), expected)


@pytest.fixture(scope="module")
def comparisons(request, spark, large_spark, sample_dir, awkward_dir, empty_dir):
    inputs = {
        "sample": (spark, sample_dir),
        "awkward": (large_spark, awkward_dir),
        "empty": (spark, empty_dir),
    }
    tasks = {}
    for case in get_selected_test_params(request, "comparisons"):
        session, data_dir = inputs[case["tables"]]
        tasks[case["job"], case["tables"]] = partial(
            check, session, case["job"], data_dir
        )
    return run_concurrently(tasks)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_query(comparisons, job, tables):
    comparisons[job, tables].result()
