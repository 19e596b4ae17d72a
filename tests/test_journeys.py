"""Hand-checkable tests for sessions, funnels, replies, payments, attribution and contact groups."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import pairwise

import numpy as np
import pytest
from tallyard.operators.funnels import compute_funnel_progress
from tallyard.operators.graph import connected_components
from tallyard.operators.matrices import invert_matrix
from tallyard.plans.marketing.acquisition import channel_removal_attribution
from tallyard.plans.quality.payments import payment_reconciliation
from tallyard.session import materialize
from tests.support import (
    assert_same_rows,
    at,
    run_sql,
    run_reference_query,
    stored,
    write_tables,
)

MINUTE = timedelta(minutes=1)


def test_funnel_progress_counts_ordered_and_unordered_steps(spark):
    # Per user: events encoded as <name><minute>, and the expected (ordered, unordered) step counts.
    cases = {
        "straight through": ("a0 b1 c2", (3, 3)),
        "swapped": ("a0 c1 b2", (2, 3)),
        "at the same time": ("a0 b0 c1", (1, 3)),
        "skips a step": ("a0 c1", (1, 1)),
        "out of time": ("a0 b59 c60", (2, 2)),
        "enters only once": ("a0 a100 b101 c102", (1, 1)),
        "before entering": ("b0 a1 c2", (1, 1)),
        "second chance": ("a0 c1 b2 c3", (3, 3)),
    }
    rows = [
        (user, event[0], at("01-01") + int(event[1:]) * MINUTE)
        for user, (events, _) in {
            **cases,
            "never enters": ("b0 c1", None),
            None: ("a0", None),
        }.items()
        for event in events.split()
    ]
    events = spark.createDataFrame(
        rows, "user_id string, event_name string, ts timestamp_ntz"
    )
    progress = compute_funnel_progress(events, ["a", "b", "c"], 60 * MINUTE).collect()
    assert {row["user_id"]: (row["ordered"], row["unordered"]) for row in progress} == {
        user: steps for user, (_, steps) in cases.items()
    }


def test_attribution_matches_iterative_markov_chain_reference(large_spark, awkward_dir):
    first_orders = run_sql(
        "SELECT user_id, min(ts) AS ts FROM purchases WHERE revenue > 0 GROUP BY ALL",
        awkward_dir,
    )
    converted_at = {row["user_id"]: row["ts"] for row in first_orders}
    journeys = defaultdict(list)
    for visit in run_sql(
        "SELECT DISTINCT * FROM visits WHERE user_id IS NOT NULL ORDER BY ts, visit_id",
        awkward_dir,
    ):
        if visit["ts"] <= converted_at.get(visit["user_id"], visit["ts"]):
            journeys[visit["user_id"]].append(visit["channel"] or "unknown")
    transitions = defaultdict(Counter)
    for user, channels in journeys.items():
        for state, next_state in pairwise(
            ["start", *channels, "bought" if user in converted_at else "lost"]
        ):
            transitions[state][next_state] += 1

    def compute_conversion_probability(removed_channel=None):
        probabilities = Counter(bought=1.0)
        for _ in range(3000):
            for state, counts in transitions.items():
                weighted_sum = sum(
                    probabilities[next_state] * n
                    for next_state, n in counts.items()
                    if next_state != removed_channel
                )
                probabilities[state] = weighted_sum / counts.total()
        return probabilities["start"]

    baseline = compute_conversion_probability()
    removal_effects = {
        channel: 1 - compute_conversion_probability(channel) / baseline
        for channel in transitions.keys() - {"start"}
    }
    expected = [
        {
            "channel": channel,
            "base_probability": baseline,
            "removed_probability": baseline * (1 - effect),
            "removal_effect": effect,
            "credited_buyers": len(journeys.keys() & converted_at.keys())
            * effect
            / sum(removal_effects.values()),
        }
        for channel, effect in removal_effects.items()
    ]
    assert_same_rows(channel_removal_attribution(large_spark, awkward_dir), expected)


def test_attribution_without_conversions_or_visits(spark, tmp_path, empty_dir):
    no_conversions_dir = write_tables(
        tmp_path, visits=[(1, 1, at("01-01"), None, "search")]
    )
    assert channel_removal_attribution(spark, no_conversions_dir).collect() == [
        ("search", 0.0, 0.0, None, None)
    ]
    assert channel_removal_attribution(spark, empty_dir).collect() == []


def test_attribution_scales_to_many_channels(spark, tmp_path):
    visits = [(user, user, at("01-01"), None, str(user)) for user in range(1001)]
    orders = [(user, user, at("01-02"), Decimal(1)) for user in range(1, 1001, 2)]
    credits = channel_removal_attribution(
        spark, write_tables(tmp_path, visits=visits, purchases=orders)
    ).collect()
    assert {int(row.channel): row.credited_buyers for row in credits} == pytest.approx(
        {n: n % 2 for n in range(1001)}
    )


def test_block_matrix_inverse_matches_numpy(large_spark):
    rng = np.random.default_rng(0)
    matrix = 9 * np.eye(8) - rng.random((8, 8)) * (rng.random((8, 8)) < 0.3)
    entries = [
        (int(row), int(col), float(value))
        for (row, col), value in np.ndenumerate(matrix)
        if value
    ]
    actual = np.zeros((8, 8))
    for row, col, value in invert_matrix(
        large_spark.createDataFrame(entries, ["row", "col", "value"]), 8, tile=3
    ).collect():
        actual[row, col] = value
    assert actual == pytest.approx(np.linalg.inv(matrix))


def test_reconciliation_matches_only_mutually_nearest_orders_and_payments(
    large_spark, tmp_path
):
    rng = random.Random(4)

    def sample_user_and_timestamp():
        return rng.choice([1, 1, 1, 2, None]), at("01-01 22:00") + timedelta(
            seconds=20 * rng.randrange(700)
        )

    orders = [
        (order_id, *sample_user_and_timestamp(), Decimal(2)) for order_id in range(400)
    ]
    payments = [
        (event_id, user, "payment", ts)
        for event_id in range(400)
        for user, ts in [sample_user_and_timestamp()]
    ]
    input_dir = write_tables(
        tmp_path / "in",
        purchases=orders + orders[:9],
        shop_events=payments + payments[:9],
    )
    expected = run_reference_query("payment_reconciliation", input_dir)
    assert_same_rows(
        payment_reconciliation(large_spark, input_dir, target=str(tmp_path)), expected
    )
    report = stored(large_spark, tmp_path, "daily_status")
    assert [
        len(report),
        *(sum(row[name] for row in report) for name in ("rows", "revenue")),
    ] == [6, len(expected), 800]


def test_connected_components_of_long_chain_star_and_pairs(spark):
    chain = random.Random(5).sample(range(400), 400)
    expected = [chain, list(range(1000, 1200)), [-7, 2**62], [500, 501]]
    edges = [
        *pairwise(chain),
        *[(1199, leaf) for leaf in range(1000, 1199)],
        (-7, 2**62),
        (501, 500),
        (500, 501),
    ]
    edges_df = materialize(spark.createDataFrame(edges, "a bigint, b bigint"))
    actual = defaultdict(list)
    for node, component in connected_components(edges_df).collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
