"""Test the observational studies on datasets small enough to verify by hand."""

import random
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallyard.functions.time import DAY, WEEK
from tallyard.operators.spans import (
    compute_presence_deltas,
    compute_span_deltas,
    with_open_span_counts,
)
from tallyard.plans.alerts.outages import outage_impact
from tallyard.plans.callcentre.causes import missed_call_causes
from tallyard.plans.marketing.buyers import buyer_value_segments
from tallyard.plans.product.adoption import messenger_adoption_effect
from tallyard.plans.product.releases import release_health, with_build_version
from tests.support import (
    assert_same_rows,
    at,
    index_by_key,
    run_reference_query,
    stored,
    write_tables,
)

SECOND = timedelta(seconds=1)


def test_outage_impact_uses_other_cities_as_control(spark, tmp_path):
    # Per user: city, then daily views for the two days before the outage, the outage day and the day after.
    users = [
        ("dark", 1, 3, 0, 1),
        ("lit", 4, 4, 6, 2),
        ("rare", 1, 0, 0, 0),
        (None, 0, 1, 1, 0),
    ]
    views = [
        (user_id, day)
        for user_id, (_, *counts) in enumerate(users)
        for day, n in enumerate(counts)
        for _ in range(n)
    ]
    input_dir = write_tables(
        tmp_path / "in",
        app_users=[
            (user_id, None, None, None, None, city)
            for user_id, (city, *_) in enumerate(users)
        ],
        feed_actions=[
            (i, user_id, 1, "view", at("02-01") + day * DAY)
            for i, (user_id, day) in enumerate(views)
        ]
        * 2,
        purchases=[(1, 0, at("02-01"), Decimal(5)), (2, 99, at("02-01"), Decimal(5))],
    )
    impact = index_by_key(
        outage_impact(spark, input_dir, date(2024, 2, 3), 2, 2, str(tmp_path)),
        "city",
        "metric",
        "event_date",
    )
    assert len(impact) == 8
    views_after, revenue = (
        [*impact["dark", metric, date(2024, 2, 4)].values()][3:]
        for metric in ("views", "revenue")
    )
    assert views_after == pytest.approx([1, 8 / 9, -1 / 9, 23 / 9, 11 / 9])
    assert revenue == [0, None, None, None, None]
    excluded_counts = {
        row["table_name"]: row["rows"] for row in stored(spark, tmp_path, "left_out")
    }
    assert excluded_counts == {"feed_actions": 2, "message_actions": 0, "purchases": 1}


def test_adopters_are_matched_with_all_nearest_controls(large_spark, tmp_path):
    # Per user: operating system, early view count, adoption flag and retention flag.
    users = [
        (None, 3, 1, 1),
        (None, 2, 0, 1),
        (None, 4, 0, 0),
        (None, 4, 0, 0),
        (None, 9, 0, 1),
        (None, 9, 1, 0),
    ]
    users += [("ios", 3, 1, 1), (None, 0, 1, 1)]
    signup_ts = at("01-01 23:00")
    early_ts = at("01-07 23:59")
    retention_ts = at("01-15")
    actions = [
        (user_id, early_ts)
        for user_id, (_, views, *_) in enumerate(users)
        for _ in range(views)
    ]
    actions += [
        (user_id, retention_ts if retained else retention_ts - SECOND)
        for user_id, (*_, retained) in enumerate(users)
    ]
    input_dir = write_tables(
        tmp_path / "in",
        app_users=[
            (user_id, signup_ts, None, None, None, None, os_name)
            for user_id, (os_name, *_) in enumerate(users)
        ],
        feed_actions=[
            (i, user_id, 1, "view", ts) for i, (user_id, ts) in enumerate(actions)
        ]
        * 2,
        message_actions=[
            (user_id, user_id, None, early_ts if user[2] else at("01-08"))
            for user_id, user in enumerate(users)
        ],
    )
    (result,) = messenger_adoption_effect(
        large_spark, input_dir, target=str(tmp_path)
    ).collect()
    assert result == pytest.approx((None, 3, 4, 2, 2 / 3 - 1 / 2, 1 / 2, 2 / 3, -1 / 6))
    matches = index_by_key(stored(large_spark, tmp_path, "matches"), "user_id")
    actual = {
        user_id: (row["matches"], row["distance"], row["match_outcome"])
        for user_id, row in matches.items()
    }
    assert actual == {0: (3, 1, 1 / 3), 5: (1, 0, 1), 6: (0, None, None)}
    assert list(stored(large_spark, tmp_path, "balance")[0].values()) == pytest.approx(
        [None, 5, 4.75, 6, 37 / 6]
    )


def test_open_span_counts_match_brute_force(large_spark):
    rng = random.Random(0)
    starts = [
        (rng.choice("aaab"), rng.randrange(5), rng.randrange(100)) for _ in range(300)
    ]
    spans = [
        (group, owner, start, start + rng.choice([0, 1, 2, 9]))
        for group, owner, start in starts
    ]
    points = [(group, ts) for group in "abc" for ts in range(-1, 112)] * 2
    spans_df = large_spark.createDataFrame(
        spans, "name string, owner int, start int, end int"
    )
    deltas_df = compute_span_deltas(spans_df, ["name", "owner"], "start", "end")
    deltas_by_column = {
        "spans": deltas_df,
        "owners": compute_presence_deltas(deltas_df, ["name", "owner"]),
    }
    result_df = with_open_span_counts(
        large_spark.createDataFrame(points, "name string, ts int"),
        ["name"],
        "ts",
        deltas_by_column,
    )
    owners = [
        [
            owner
            for name, owner, start, end in spans
            if name == group and start <= ts < end
        ]
        for group, ts in points
    ]
    expected = [
        (*point, len(owner_ids), len(set(owner_ids)))
        for point, owner_ids in zip(points, owners, strict=True)
    ]
    assert sorted(result_df.collect()) == sorted(expected)


def test_classifies_every_missed_call_cause(spark, tmp_path):
    # Agent 7's call in centre 1 has a 10-second wait, then 60 seconds of talk across midnight. The shift ends with it.
    start = at("01-01 23:59:30")
    cases = {
        (1, None, -1): (0, 0, 0, "unstaffed"),
        (1, None, 9): (1, 1, 0, "unrouted"),
        (1, None, 10): (0, 1, 1, "all_busy"),
        (2, 7, 69): (0, 1, 0, "agent_busy"),
        (3, 7, 70): (0, 1, 0, "agent_free"),
        (1, None, 70): (0, 1, 0, "unrouted"),
        (1, None, 71): (0, 0, 0, "unstaffed"),
    }
    calls = [
        (i, centre, agent, start + s * SECOND, "in", True, 1, 99)
        for i, (centre, agent, s) in enumerate(cases)
    ]
    input_dir = write_tables(
        tmp_path / "in", call_log=[*calls, (99, 1, 7, start, "in", False, 10, 60)] * 2
    )
    assert [
        row[3:]
        for row in sorted(missed_call_causes(spark, input_dir, str(tmp_path)).collect())
    ] == [*cases.values()]
    by_agent = {
        row["cause"]: row["calls"] for row in stored(spark, tmp_path, "by_agent")
    }
    assert by_agent == {"agent_busy": 1, "agent_free": 1}
    assert sum(row["calls"] for row in stored(spark, tmp_path, "by_centre")) == len(
        cases
    )


def test_build_version_is_parsed_only_from_valid_json_object(spark):
    # Synthetic JSON properties, most of them deliberately malformed.
    invalid_suffixes = "", ', "a": "cut', ', "a": [1', "} x", "},{}", "}]"
    invalid_versions = "1.2", '"1.2.3\\n"', '"1.2.1234567890"', '["1.2.3"]'
    cases = {
        ' {"trace": {"a": [1, "}"]}, "build": "4.10.1"}\n': "4.10.1",
        '{"build": "\\u0034.02.0"}': "4.02.0",
        None: "no_props",
        **dict.fromkeys(
            ["", "null", '"1.2.3"', '[{"build": "1.2.3"}]', "{'build': '1.2.3'}"],
            "not_an_object",
        ),
        **{
            '{"build": "1.2.3"' + suffix: "not_an_object" for suffix in invalid_suffixes
        },
        **dict.fromkeys(
            [
                "{}",
                '{"Build": "1.2.3"}',
                '{"app": {"build": "1.2.3"}}',
                '{"build": null}',
            ],
            "no_build",
        ),
        **{f'{{"build": {value}}}': "not_a_version" for value in invalid_versions},
    }
    events_df = spark.createDataFrame(
        [(props, props) for props in cases], "given string, props string"
    )
    assert {
        row.given: row.build or row.fault
        for row in with_build_version(events_df).collect()
    } == cases


def test_build_is_compared_with_previous_version_in_numeric_order(spark, tmp_path):
    crash_counts = {'{"build": "4.10.1"}': 30, '{"build": "4.2.0"}': 5, "{": 1, None: 0}
    events = [
        (
            1000 * i + user_id,
            user_id,
            "crash" if user_id < crash_count else "cart",
            at("02-01"),
            props,
        )
        for i, (props, crash_count) in enumerate(crash_counts.items())
        for user_id in range(100)
    ]
    health_df = release_health(
        spark,
        write_tables(tmp_path / "in", shop_events=events * 2),
        target=str(tmp_path),
    )
    actual = {
        row.build: (row.users, row.adoption, row.previous_build, row.worse)
        for row in health_df.collect()
    }
    assert actual == {
        "4.10.1": (100, 1, "4.2.0", True),
        "4.2.0": (100, 1, None, False),
        None: (100, 1, None, False),
    }
    parse_error_counts = {
        row["reason"]: row["events"] for row in stored(spark, tmp_path, "unreadable")
    }
    assert parse_error_counts == {"not_an_object": 100, "no_props": 100}


def test_incremental_weekly_segments_match_full_recompute(
    spark, small_sample_dir, tmp_path
):
    start_date = date(2024, 1, 8)
    for run_date in (start_date, start_date + WEEK, start_date + WEEK):
        latest_df = buyer_value_segments(
            spark, small_sample_dir, [run_date], str(tmp_path)
        )
    expected = [
        row
        for row in run_reference_query("buyer_value_segments", small_sample_dir)
        if row["as_of"] <= start_date + WEEK
    ]
    assert any(row["previous_segment"] for row in expected)
    assert_same_rows(latest_df, [row for row in expected if row["as_of"] > start_date])
    assert sum(row["buyers"] for row in stored(spark, tmp_path, "moves")) == len(
        expected
    )
