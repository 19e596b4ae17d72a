"""Tests for the sequential log-rank test: a hand-computed example and error rates over simulated experiments."""

import math

import numpy as np
import pandas as pd
import pytest

from tallyard.operators.sequential import sequential_log_rank

RUNNING_TOTALS_SCHEMA = (
    "experiment bigint, arm string, event_date bigint, users bigint, buyers bigint"
)


def run_sequential_test(spark, totals):
    totals_df = spark.createDataFrame(totals, RUNNING_TOTALS_SCHEMA)
    return sequential_log_rank(
        totals_df, "control", ["experiment"], alpha=0.05, effect_scale=0.2
    )


def simulate_running_totals(
    rate_ratio: float, experiments: int, days: int = 40
) -> pd.DataFrame:
    """Simulate running totals for unequally sized arms with continuous enrollment and a varying daily conversion rate."""
    rng, rows = np.random.default_rng(0), []
    for arm, daily_new_users, rate_multiplier in (
        ("control", 300, 1.0),
        ("new", 100, rate_ratio),
    ):
        buyers = np.zeros(experiments, int)
        for day in range(1, days + 1):
            buyers += rng.binomial(
                daily_new_users * day - buyers, rate_multiplier * 0.004 * (1 + day % 3)
            )
            rows += [
                (experiment_id, arm, day, daily_new_users * day, count)
                for experiment_id, count in enumerate(buyers)
            ]
    return pd.DataFrame(
        rows, columns=["experiment", "arm", "event_date", "users", "buyers"]
    )


def test_matches_hand_computed_example(spark):
    buyers = {"control": [0, 10, 40], "new": [0, 40, 40]}
    totals = [
        (1, arm, day, 100, count)
        for arm, counts in buyers.items()
        for day, count in enumerate(counts)
    ]
    no_buyers_day, uplift_day, tied_day = (
        run_sequential_test(spark, totals).orderBy("event_date").collect()
    )
    assert (
        no_buyers_day.excess_buyers,
        no_buyers_day.log_rate_ratio,
        no_buyers_day.p_value,
        no_buyers_day.decided,
    ) == (0, None, 1, False)

    variance = 50 * 0.25 * 150 / 199
    assert (uplift_day.excess_buyers, uplift_day.log_rate_ratio) == pytest.approx(
        (15, 15 / variance)
    )
    assert uplift_day.p_value == pytest.approx(
        math.sqrt(1 + variance / 25) * math.exp(-(15**2) / (2 * (variance + 25)))
    )
    assert uplift_day.decided and uplift_day.ci_low > 0

    assert tied_day.excess_buyers == pytest.approx(15 - 30 * 60 / 150)
    assert tied_day.p_value == uplift_day.p_value


@pytest.mark.parametrize(
    ("rate_ratio", "least", "most"), [(1.0, 0.0, 0.05), (1.3, 0.9, 1.0)]
)
def test_daily_analyses_control_false_positives_and_detect_true_effect(
    spark, rate_ratio, least, most
):
    daily_results = run_sequential_test(
        spark, simulate_running_totals(rate_ratio, experiments=500)
    ).toPandas()
    assert least <= daily_results.groupby("experiment").decided.any().mean() <= most
    outside_ci = (daily_results.ci_low > math.log(rate_ratio)) | (
        daily_results.ci_high < math.log(rate_ratio)
    )
    assert outside_ci.groupby(daily_results.experiment).any().mean() <= 0.08
