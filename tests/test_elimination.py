"""Tests comparing sparse elimination with dense matrix inverses and closed-form solutions."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallyard.functions.columns import build_struct, rows
from tallyard.operators import elimination, matrices
from tallyard.operators.attribution import removal_effects
from tallyard.operators.elimination import solve_with_diagonal
from tallyard.session import materialize


@pytest.fixture
def stored_tables(monkeypatch):
    """Capture every DataFrame that the solver materializes."""
    tables = []
    for module in (elimination, matrices):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: tables.append(materialize(df)) or tables[-1],
        )
    return tables


def assert_matches_dense_solution(spark, weights: np.ndarray, **options) -> None:
    matrix = np.diag(weights.sum(axis=1) + 1) - weights
    rhs = np.arange(len(weights)) % 3
    row, col = matrix.nonzero()
    entries_df = spark.createDataFrame(
        pa.table({"row": row, "col": col, "value": matrix[row, col]})
    )
    rhs_df = spark.createDataFrame(
        pa.table({"row": np.arange(len(weights)), "value": rhs})
    )
    _, diagonal, solution = zip(
        *sorted(solve_with_diagonal(entries_df, rhs_df, **options).collect()),
        strict=True,
    )
    assert diagonal == pytest.approx(np.linalg.inv(matrix).diagonal(), rel=1e-10)
    assert solution == pytest.approx(np.linalg.solve(matrix, rhs), rel=1e-10)


def test_directed_cycles_sinks_and_isolated_states(large_spark):
    weights = np.zeros((12, 12))
    weights[range(7), [1, 2, 3, 4, 5, 6, 0]] = range(1, 8)
    weights[7, 0], weights[3, 8], weights[9, 9], weights[10, 2], weights[2, 10] = (
        2,
        5,
        4,
        1,
        9,
    )
    assert_matches_dense_solution(large_spark, weights)


def test_dense_core_with_sparse_periphery(spark):
    # At 100 rows or more, OpenBLAS uses multithreaded inversion, which can hang in a process that has forked.
    rng = np.random.default_rng(1)
    weights = np.zeros((80, 80))
    weights[:25, :25] = rng.integers(1, 9, (25, 25))
    weights[range(25, 80), rng.integers(25, size=55)] = weights[
        rng.integers(25, size=55), range(25, 80)
    ] = 3
    assert_matches_dense_solution(spark, weights)


@pytest.mark.parametrize("spokes", [2000, 20_000])
def test_star_graph_matches_closed_form_with_linear_row_count(
    spark, stored_tables, spokes
):
    # Each journey goes from the hub to its own spoke channel and back. Journeys through odd channels convert.
    spoke_channel = F.col("id").cast("string")
    hub = lit("hub")
    steps = [
        build_struct(previous=a, channel=b)
        for a, b in ((lit(None), hub), (hub, spoke_channel), (spoke_channel, hub))
    ]
    grouped_steps = (
        spark.range(spokes).select("id", rows(*steps)).groupBy("previous", "channel")
    )
    transitions_df = grouped_steps.agg(
        count("*").alias("moves"), F.sum(F.col("id") % 2).alias("converting_moves")
    )
    actual = dict(
        removal_effects(transitions_df)
        .select("channel", "removed_probability")
        .collect()
    )

    # Of the transitions from the hub, 1/4 convert and 1/2 go to a spoke. All spokes except the removed one lead back.
    prob_without_spoke = 0.25 / (1 - 0.5 * (spokes - 1) / spokes)
    assert actual == pytest.approx(
        {"hub": 0} | {str(spoke): prob_without_spoke for spoke in range(spokes)},
        abs=1e-10,
    )
    assert sum(table.count() for table in stored_tables) < 8 * 2 * spokes
