"""Approximate jobs stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest
from tallyard.plans.callcentre.durations import approx_wait_percentiles
from tests.support import assert_same_rows, at, index_by_key, run_sql, stored

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["large_sample_dir", "awkward_dir", "empty_dir"]
)


def assert_estimates(
    estimated, exact, count_columns: list[str], rel_tol: float, abs_tol: int
) -> None:
    key_columns = [name for name in estimated.columns if name not in count_columns]
    estimated, exact = index_by_key(estimated, *key_columns), index_by_key(
        exact, *key_columns
    )
    assert estimated.keys() == exact.keys()
    for group, row in exact.items():
        for name in count_columns:
            assert estimated[group][name] == pytest.approx(
                row[name], rel=rel_tol, abs=abs_tol
            )
            assert (estimated[group][name] == 0) == (row[name] == 0)


@parametrize_datasets
def test_wait_percentiles_are_within_rank_error_bound(request, spark, tables):
    input_dir = request.getfixturevalue(tables)
    sorted_waits = """SELECT centre_id, list(wait_s ORDER BY wait_s) AS waits
                      FROM (SELECT DISTINCT * FROM call_log WHERE direction = 'in' AND wait_s >= 0)
                      GROUP BY ROLLUP (centre_id) HAVING count(*) > 0"""
    exact = index_by_key(run_sql(sorted_waits, input_dir), "centre_id")
    estimated = index_by_key(approx_wait_percentiles(spark, input_dir), "centre_id")
    assert estimated.keys() == exact.keys()
    for centre, row in estimated.items():
        waits = exact[centre]["waits"]
        assert row["calls"] == len(waits)
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            ranks = range(
                bisect_left(waits, row[name]) + 1, bisect_right(waits, row[name]) + 1
            )
            assert any(
                abs(rank - quantile * len(waits)) <= 0.005 * len(waits) + 1
                for rank in ranks
            )
