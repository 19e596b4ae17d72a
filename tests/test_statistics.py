"""Test the statistical operators against hand-computed examples and expected invariants."""

import math
import random
from statistics import mean, variance

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyard.operators.effects import (
    Metric,
    build_ab_report,
    covariate_adjusted_test,
    linearize_ratio,
)
from tallyard.operators.multiplicity import adjust_many_p_values, adjust_p_values
from tallyard.operators.resampling import bootstrap, run_aa_tests
from tallyard.operators.significance import (
    chi_square,
    critical_z,
    mann_whitney,
    proportion_test,
    t_test,
)
from tallyard.session import materialize
from tests.support import assert_same_rows, index_by_key, collect_rows


def make_units_df(spark, schema="x double", **arms):
    rows = [
        (arm, *np.atleast_1d(value).tolist())
        for arm, values in arms.items()
        for value in values
    ]
    rows_with_ids = [(user_id, *row) for user_id, row in enumerate(rows)]
    return materialize(
        spark.createDataFrame(rows_with_ids, f"user_id bigint, arm string, {schema}")
    )


def test_t_test_matches_hand_computed_values(spark):
    units_df = make_units_df(spark, A=[1.0, 3.0], B=[2.0, 8.0, None], lone=[4.0])
    (welch,) = t_test(units_df, "x", "A").collect()
    assert (welch["t"], welch["df"]) == pytest.approx((3 / math.sqrt(10), 100 / 82))
    (student,) = t_test(units_df, "x", "A", equal_var=True).collect()
    assert (student["df"], student["p_value"]) == pytest.approx(
        (2, 1 - math.sqrt(0.9 / 2.9))
    )
    (swapped,) = t_test(units_df, "x", "B").collect()
    assert (swapped["t"], swapped["p_value"]) == pytest.approx(
        (-welch["t"], welch["p_value"])
    )


def test_proportion_test_matches_hand_computed_values(spark):
    units_df = make_units_df(
        spark,
        "bought boolean",
        A=[True] * 20 + [False] * 80,
        B=[True] * 30 + [False] * 70,
    )
    (result,) = proportion_test(units_df, "bought", "A").collect()
    assert result["z"] == pytest.approx(0.1 / math.sqrt(0.25 * 0.75 * 0.02))
    assert result["ci_high"] == pytest.approx(0.1 + 1.959964 * math.sqrt(0.0037))
    (chi2_result,) = chi_square(units_df, "arm", "bought").collect()
    assert (chi2_result["chi_square"], chi2_result["p_value"]) == pytest.approx(
        (result["z"] ** 2, result["p_value"])
    )


def test_chi_square_counts_empty_cells(spark):
    (result,) = chi_square(
        make_units_df(spark, A=[1.0] * 3, B=[None] * 9), "arm", "x"
    ).collect()
    assert (
        result["chi_square"],
        result["cramers_v"],
        result["sparse_cells"],
    ) == pytest.approx((12, 1, 3))


def test_mann_whitney_u_matches_pairwise_count(large_spark):
    rng = random.Random(2)
    arms = {
        arm: [float(rng.randrange(12)) for _ in range(size)]
        for arm, size in {"A": 70, "B": 40, "C": 1}.items()
    }
    results = index_by_key(
        mann_whitney(make_units_df(large_spark, **arms), "x", "A"), "arm"
    )
    for arm in "BC":
        assert results[arm]["u"] == sum(
            (x > y) + (x == y) / 2 for x in arms[arm] for y in arms["A"]
        )


def test_equal_ratios_yield_null_statistics_at_any_scale(spark):
    units_df = make_units_df(
        spark,
        "likes bigint, views bigint",
        A=[(1, 49), (3, 147), (7, 343)],
        B=[(5, 245), (11, 539)],
    )
    ctr = col("likes") / col("views")
    metrics = {
        "welch": Metric(ctr),
        "ranks": Metric(ctr, "mann_whitney"),
        "linearized": Metric("likes", "linearized", per="views"),
        "share": Metric(ctr > 0, "proportion"),
    }
    report = index_by_key(build_ab_report(units_df, metrics, "A"), "metric")
    assert [
        (report[name]["statistic"], report[name]["p_value"]) for name in metrics
    ] == [(None, None)] * 4


def test_linearize_ratio_handles_large_counts(spark):
    units_df = make_units_df(
        spark,
        "likes bigint, views bigint",
        A=[(10**12, 4 * 10**12), (0, 10**12)],
        B=[(3, 10)],
    )
    actual = [
        row["linearized"]
        for row in linearize_ratio(units_df, "likes", "views", "A")
        .orderBy("user_id")
        .collect()
    ]
    assert actual == pytest.approx([2e11, -2e11, 1])


def test_perfectly_correlated_covariate_yields_zero_adjusted_error(spark):
    units_df = make_units_df(
        spark, "y bigint, x bigint", A=[(1, 3), (7, 21), (2, 6)], B=[(11, 33), (5, 15)]
    )
    (result,) = covariate_adjusted_test(units_df, "y", "x", "A").collect()
    assert result["theta"] == pytest.approx(1 / 3)
    assert (result["adjusted_error"], result["p_value"]) == (0, None)


def test_linearized_metric_requires_denominator():
    with pytest.raises(ValueError, match="per"):
        Metric("likes", "linearized")


def test_critical_values():
    assert (critical_z(0.05), critical_z(0.05, power=0.8)) == (1.959964, 2.801585)


@pytest.mark.parametrize("adjust", [adjust_p_values, adjust_many_p_values])
def test_adjusted_p_values_match_hand_computed_values(large_spark, adjust):
    p_values = [
        ("f", 0.01),
        ("f", 0.04),
        ("f", 0.03),
        ("f", 0.03),
        ("f", 0.5),
        ("f", None),
        (None, 0.2),
    ]
    p_values_df = large_spark.createDataFrame(p_values, "family string, p_value double")
    adjusted = adjust(
        p_values_df,
        {"bonferroni": "bonferroni", "holm": "holm", "bh": "bh"},
        ["family"],
    ).collect()
    expected = {
        0.01: (0.05, 0.05, 0.05),
        0.03: (0.15, 0.12, 0.05),
        0.04: (0.2, 0.12, 0.05),
        0.5: (1, 0.5, 0.5),
        0.2: (0.2, 0.2, 0.2),
        None: (None, None, None),
    }
    assert len(adjusted) == len(p_values)
    for row in adjusted:
        assert row[2:] == pytest.approx(expected[row["p_value"]])


def test_aa_splits_partition_units_and_control_false_positive_rate(spark):
    values = np.random.default_rng(3).beta(2, 6, 800).tolist()
    units_df = make_units_df(spark, A=values)
    splits = collect_rows(run_aa_tests(units_df, "x", 1000, "salt"))
    assert sorted(split["split_no"] for split in splits) == list(range(1, 1001))
    total = sum(values)
    total_ss = variance(values) * 799
    for split in splits:
        arm_stats = [
            (split[f"n_{arm}"], split[f"mean_{arm}"], split[f"var_{arm}"])
            for arm in "ab"
        ]
        assert sum(n for n, _, _ in arm_stats) == 800
        assert sum(n * avg for n, avg, _ in arm_stats) == pytest.approx(total)
        assert sum(
            (n - 1) * var + n * (avg - total / 800) ** 2 for n, avg, var in arm_stats
        ) == pytest.approx(total_ss)
    assert 0.03 < mean(split["p_value"] < 0.05 for split in splits) < 0.07
    assert variance(split["n_a"] for split in splits) == pytest.approx(200, rel=0.15)

    assert_same_rows(
        run_aa_tests(units_df.repartition(5, "x"), "x", 1000, "salt"), splits
    )
    other_salt_splits = index_by_key(
        run_aa_tests(units_df, "x", 1000, "pepper"), "split_no"
    )
    assert (
        mean(
            split["n_a"] == other_salt_splits[split["split_no"]]["n_a"]
            for split in splits
        )
        < 0.1
    )


@pytest.mark.parametrize("values", [[], [0.3], [0.1] * 9])
def test_aa_splits_without_variance_have_null_p_value(spark, values):
    splits = collect_rows(run_aa_tests(make_units_df(spark, A=values), "x", 50, "salt"))
    assert [(split["n_a"] + split["n_b"], split["p_value"]) for split in splits] == [
        (len(values), None)
    ] * 50


def test_bootstrap_interval_matches_delta_method(spark):
    rng = np.random.default_rng(4)
    views = {arm: rng.integers(1, 60, 600) for arm in "AB"}
    likes = {
        arm: rng.binomial(views[arm], rng.beta(shape, 8, 600))
        for arm, shape in {"A": 2, "B": 3}.items()
    }
    arms = {arm: list(zip(likes[arm], views[arm], strict=True)) for arm in "AB"}
    units_df = make_units_df(spark, "likes bigint, views bigint", **arms, lone=[(1, 1)])
    ratios = {arm: likes[arm].sum() / views[arm].sum() for arm in "AB"}
    variances = [
        ((likes[arm] - ratios[arm] * views[arm]) ** 2).sum() / views[arm].sum() ** 2
        for arm in "AB"
    ]
    difference = ratios["B"] - ratios["A"]
    margin = 1.96 * math.sqrt(sum(variances))

    (result,) = collect_rows(bootstrap(units_df, "likes", "views", "A"))
    assert (
        result["n_control"],
        result["n_arm"],
        result["difference"],
    ) == pytest.approx((600, 600, difference))
    expected_ci = difference - margin, difference + margin
    assert (result["ci_low"], result["ci_high"]) == pytest.approx(
        expected_ci, abs=margin / 6
    )
    assert_same_rows(
        bootstrap(units_df.repartition(7), "likes", "views", "A"), [result]
    )
