"""Tests for the side outputs and parameters of the experiment jobs."""

from collections import Counter
from datetime import timedelta
from decimal import Decimal
from statistics import NormalDist, mean

import pytest

from tallyard.operators.enrolment import assign_arms
from tallyard.plans.experiments.behaviour import (
    font_change_test,
    payment_funnel_ab_test,
)
from tallyard.plans.experiments.design import aa_test, ctr_power_curve
from tallyard.plans.experiments.feed import (
    bootstrap_ctr_interval,
    experiment_effect_by_exposure_day,
    feed_ctr_ab_test,
)
from tallyard.plans.experiments.messenger import messenger_group_test
from tallyard.plans.experiments.shop import shop_ab_test
from tallyard.plans.experiments.validity import experiment_audit
from tests.support import (
    at,
    index_by_key,
    collect_rows,
    run_sql,
    run_reference_query,
    stored,
    write_tables,
)

START = at("02-01")
END = at("02-15")
LATER = at("02-03")
BOTH_ARMS, TOO_EARLY, ELSEWHERE = 90, 91, 7


@pytest.fixture(scope="module")
def trial_dir(tmp_path_factory):
    """Write trial data with users 0 to 7 alternating between arms A and B. Users 6 and 7 are inactive."""
    equal_weights = [("A", 1), ("B", 1)]
    experiments = [
        (f"{surface}_trial", surface, START, END, "A", equal_weights)
        for surface in ("feed", "shop")
    ]
    enrolments = [(user, "AB"[user % 2], at("02-02")) for user in range(8)]
    enrolments += [
        (BOTH_ARMS, "A", START),
        (BOTH_ARMS, "B", LATER),
        (TOO_EARLY, "A", at("01-31")),
    ]
    return write_tables(
        tmp_path_factory.mktemp("trial"),
        experiments=[
            *experiments,
            ("rival", "shop", at("02-14"), at("02-20"), "A", equal_weights),
        ],
        assignments=[
            (user, name, arm, assigned_at)
            for name, *_ in experiments
            for user, arm, assigned_at in enrolments
        ]
        + [(ELSEWHERE, "rival", "A", at("03-01"))],
        feed_actions=[(user, user, 1, "view", LATER, LATER) for user in range(6)],
        purchases=[(user, user, LATER, Decimal(10**user)) for user in range(6)],
        shop_events=[
            *[(user, user, "cart", LATER) for user in range(6)],
            (10, 0, "cart", LATER),
            (11, 1, "payment", at("02-03 02:00")),
            (12, 2, "cart", START),
            (13, None, "cart", LATER),
            (14, BOTH_ARMS, "cart", LATER),
            (15, 3, None, LATER),
            (16, 3, "cart", END),
        ],
    )


def test_feed_ab_test_reports_excluded_users(spark, trial_dir, tmp_path):
    result_df = feed_ctr_ab_test(spark, trial_dir, ["feed_trial"], target=str(tmp_path))
    assert {(row["n_control"], row["n_arm"]) for row in result_df.collect()} == {(3, 3)}
    exclusions = {
        row["reason"]: row["users"] for row in stored(spark, tmp_path, "left_out")
    }
    assert exclusions == {"several_arms": 1, "out_of_period": 1, "no_view": 2}


def test_funnel_ab_test_writes_validity_checks(spark, trial_dir, tmp_path):
    def get_step_counts(hours):
        conversion_window = timedelta(hours=hours)
        result_df = payment_funnel_ab_test(
            spark,
            trial_dir,
            "shop_trial",
            ["cart", "payment"],
            conversion_window,
            str(tmp_path),
        )
        return {
            row["step"]: (row["n_arm"], row["reached_arm"], row["excluded_users"])
            for row in result_df.collect()
        }

    assert get_step_counts(hours=3) == {1: (3, 3, 3), 2: (3, 1, 3)}
    assert get_step_counts(hours=2) == {1: (3, 3, 3), 2: (3, 0, 3)}
    exclusions = {
        row["user_id"]: row["reason"]
        for row in stored(spark, tmp_path, "excluded_users")
    }
    assert exclusions == {
        BOTH_ARMS: "several_arms",
        TOO_EARLY: "out_of_period",
        ELSEWHERE: "in_other",
    }
    assert stored(spark, tmp_path, "inactive_members") == [{"user_id": 6, "arm": "A"}]
    split_check = {
        row["arm"]: (row["observed"], row["mismatch"])
        for row in stored(spark, tmp_path, "split_check")
    }
    assert split_check == {"A": (4, False), "B": (3, False)}


def test_font_change_test_counts_exclusions_by_reason(spark, trial_dir, tmp_path):
    font_change_test(spark, trial_dir, "shop_trial", target=str(tmp_path))
    exclusions = {
        (row["unit"], row["reason"]): row["count"]
        for row in stored(spark, tmp_path, "left_out")
    }
    event_reasons = [
        "repeat",
        "before_assignment",
        "no_user",
        "not_a_member",
        "no_event_name",
        "outside_period",
    ]
    expected = [
        ("users", "several_arms"),
        ("users", "out_of_period"),
        *[("events", reason) for reason in event_reasons],
    ]
    assert exclusions == dict.fromkeys(expected, 1)


def test_shop_ab_test_excludes_and_reports_outliers(spark, trial_dir, tmp_path):
    result = index_by_key(
        shop_ab_test(spark, trial_dir, "shop_trial", 0.6, str(tmp_path)), "metric"
    )
    assert (
        result["order_value"]["value_control"],
        result["order_value"]["value_arm"],
    ) == (50.5, 505)
    exclusions = {
        row["user_id"]: row["reason"] for row in stored(spark, tmp_path, "left_out")
    }
    assert exclusions == {
        4: "outlier",
        5: "outlier",
        BOTH_ARMS: "several_arms",
        TOO_EARLY: "out_of_period",
    }


def test_inactive_flag_is_exact_for_intraday_experiment(spark, tmp_path):
    event_times = [
        (1, "09:00"),
        (1, "11:00"),
        (1, "13:00"),
        (2, "09:00"),
        (2, "12:00"),
        (2, "13:00"),
    ]
    input_dir = write_tables(
        tmp_path,
        experiments=[
            ("brief", "shop", at("02-01 10:00"), at("02-01 12:00"), "A", [("A", 1)])
        ],
        assignments=[(user, "brief", "A", at("02-01 10:00")) for user in (1, 2)],
        shop_events=[
            (event_id, user, None, at(f"02-01 {ts}"))
            for event_id, (user, ts) in enumerate(event_times)
        ],
    )
    assert dict(
        experiment_audit(spark, input_dir).select("user_id", "inactive").collect()
    ) == {1: False, 2: True}


def test_activity_before_experiment_start_counts_for_early_enrolment(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        experiments=[("trial", "shop", START, END, "A", [("A", 1)])],
        assignments=[(1, "trial", "A", at("01-20"))],
        shop_events=[(1, 1, "cart", at("01-21"))],
    )
    assert experiment_audit(spark, input_dir).select(
        "out_of_period", "inactive"
    ).collect() == [(True, False)]


@pytest.fixture(scope="module")
def viewers(sample_dir):
    """Return the feed viewer count and the mean and variance of per-user CTR (likes per view)."""
    return run_sql(
        """SELECT count(ctr) AS n, avg(ctr) AS mean, var_samp(ctr) AS var FROM (
             SELECT count_if(action_type = 'like') / nullif(count_if(action_type = 'view'), 0) AS ctr
             FROM (SELECT DISTINCT * FROM feed_actions WHERE user_id IS NOT NULL) GROUP BY user_id)""",
        sample_dir,
    )[0]


def test_every_aa_split_reproduces_overall_viewer_stats(spark, sample_dir, viewers):
    for split in aa_test(spark, sample_dir, splits=20).collect():
        arm_stats = [
            (split[f"n_{arm}"], split[f"mean_{arm}"], split[f"var_{arm}"])
            for arm in "ab"
        ]
        overall_mean = sum(n * arm_mean for n, arm_mean, _ in arm_stats) / split.units
        sum_of_squares = sum(
            (n - 1) * variance + n * (arm_mean - overall_mean) ** 2
            for n, arm_mean, variance in arm_stats
        )
        assert {
            "n": split.units,
            "mean": overall_mean,
            "var": sum_of_squares / (split.units - 1),
        } == pytest.approx(viewers)


def test_aa_false_positive_rate_matches_nominal_rate(spark, sample_dir, tmp_path):
    splits = collect_rows(aa_test(spark, sample_dir, target=str(tmp_path)))
    (rate,) = {split["false_positive_rate"] for split in splits}
    assert 0.02 <= rate <= 0.08
    assert 0.45 <= mean(split["p_value"] for split in splits) <= 0.55
    histogram = {
        row["bin"]: row["count"] for row in stored(spark, tmp_path, "p_value_histogram")
    }
    assert histogram == Counter(int(split["p_value"] * 20) + 1 for split in splits)
    assert histogram[1] == round(rate * 1000)


def test_simulated_power_matches_normal_approximation(spark, sample_dir, viewers):
    curve = ctr_power_curve(spark, sample_dir).collect()
    assert len(curve) == 7
    for lift, _, power in curve:
        expected_z = (
            lift
            * viewers["mean"]
            / (2 * viewers["var"] * (1 + (1 + lift) ** 2) / viewers["n"]) ** 0.5
        )
        assert power == pytest.approx(
            NormalDist().cdf(expected_z - 1.96) + NormalDist().cdf(-expected_z - 1.96),
            abs=0.05,
        )


def test_bootstrap_interval_contains_observed_difference(large_spark, awkward_dir):
    comparisons = [
        row
        for row in run_reference_query("feed_ctr_ab_test", awkward_dir)
        if row["test"] == "welch"
    ]
    expected = index_by_key(comparisons, "experiment", "arm")
    actual = index_by_key(
        bootstrap_ctr_interval(large_spark, awkward_dir), "experiment", "arm"
    )
    assert actual and actual.keys() == expected.keys()
    for key, row in actual.items():
        assert (row["n_control"], row["n_arm"]) == (
            expected[key]["n_control"],
            expected[key]["n_arm"],
        )
        assert row["difference"] == pytest.approx(
            expected[key]["ctr_arm"] - expected[key]["ctr_control"]
        )
        assert row["ci_low"] <= row["difference"] <= row["ci_high"]


def test_assignment_follows_weights_and_is_independent_across_experiments(spark):
    users_df = spark.range(20_000).toDF("user_id")
    assignments_df = assign_arms(
        users_df, {"one": [("A", 1), ("B", 3)], "two": [("A", 1), ("B", 1)]}
    )
    pair_counts = Counter(
        row[1:]
        for row in assignments_df.groupBy("user_id")
        .pivot("experiment")
        .agg({"arm": "max"})
        .collect()
    )
    assert pair_counts == pytest.approx(
        {("A", "A"): 2500, ("A", "B"): 2500, ("B", "A"): 7500, ("B", "B"): 7500},
        rel=0.06,
    )
    with pytest.raises(ValueError, match="positive weight"):
        assign_arms(users_df, {"one": [("A", 0)]})


def test_assignment_scales_to_many_experiments(large_spark):
    arm_weights = {f"trial {i}": [("A", 1), ("B", 1)] for i in range(10_001)}
    assignments = index_by_key(
        assign_arms(large_spark.range(2).toDF("user_id"), arm_weights),
        "experiment",
        "user_id",
    )
    assert len(assignments) == 20_002
    assert all(
        row["arm"] == "AB"[row["ticket"] >= 2**31] for row in assignments.values()
    )


def test_effect_by_exposure_day_detects_novelty_effect(spark, tmp_path):
    # Likes per user on exposure days 0 and 1, with two views on each day. Users 2 and 3 are in arm B.
    likes = {0: (0, 1), 1: (1, 0), 2: (2, 1), 3: (1, 0)}
    assigned_at = {user: START + timedelta(hours=9 * user) for user in likes}
    offsets = timedelta(hours=23, minutes=59), timedelta(hours=24)
    actions = [
        (user, 1, action_type, assigned_at[user] + offset, END)
        for user, counts in likes.items()
        for offset, count in zip(offsets, counts, strict=True)
        for action_type in ["view"] * 2 + ["like"] * count
    ]
    input_dir = write_tables(
        tmp_path,
        experiments=[("trial", "feed", START, END, "A", [])],
        assignments=[
            (user, "trial", "AB"[user // 2], assigned_at[user]) for user in likes
        ],
        feed_actions=[(event_id, *action) for event_id, action in enumerate(actions)],
    )
    first_day, second_day = (
        row[2:]
        for row in sorted(experiment_effect_by_exposure_day(spark, input_dir).collect())
    )
    assert first_day == pytest.approx(
        (0, 2, 2, 0.25, 0.75, 0.5, 0.125**0.5, 2, 1 - 0.5**0.5)
    )
    assert second_day == pytest.approx((1, 2, 2, 0.25, 0.25, 0, 0.125**0.5, 0, 1))


def test_group_test_uses_clustered_standard_errors_and_reports_exclusions(
    spark, tmp_path
):
    # (group, arm, message count) per user. Group 5 has members in both arms.
    users = [
        (1, "A", 1),
        (1, "A", 3),
        (2, "A", 0),
        (2, "A", 0),
        (3, "B", 5),
        (4, "B", 3),
        (5, "A", 9),
        (5, "B", 9),
    ]
    invalid_enrolments = [
        (20, 1, "A", START),
        (20, 1, "B", START),
        (21, 1, "A", START),
        (21, 2, "A", START),
        (22, 3, "A", END),
    ]
    enrolments = [
        (user, group, arm, START) for user, (group, arm, _) in enumerate(users)
    ] + invalid_enrolments
    messages = [
        (10 * user + n, user, None, LATER, LATER)
        for user, (*_, sent_count) in enumerate(users)
        for n in range(sent_count)
    ]
    input_dir = write_tables(
        tmp_path / "in",
        group_experiments=[("trial", START, END, "A")],
        group_assignments=[(user, "trial", *rest) for user, *rest in enrolments],
        message_actions=messages,
    )
    (result,) = messenger_group_test(spark, input_dir, str(tmp_path)).collect()
    assert result[2:] == pytest.approx(
        (4, 2, 2, 2, 1, 4, 3, 2**0.5, 3 / 2**0.5, 1 - 3 / 13**0.5)
    )
    exclusions = {
        row["reason"]: (row["users"], row["groups"])
        for row in stored(spark, tmp_path, "left_out")
    }
    assert exclusions == {
        "several_arms": (1, 1),
        "several_groups": (1, 2),
        "out_of_period": (1, 1),
        "torn_group": (2, 1),
    }
