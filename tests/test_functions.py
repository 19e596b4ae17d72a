import math
import re
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyard.functions import tails
from tallyard.functions.hashing import stable_id
from tallyard.functions.numbers import (
    sum_with_zero_tolerance,
    safe_divide,
    sample_variance,
)
from tallyard.functions.text import (
    parse_number,
    format_plain_number,
    render_template,
    url_parameter_pattern,
)
from tallyard.functions.time import (
    HOUR,
    Period,
    add_periods,
    bucket_start,
    floor_time,
    from_instant,
    format_minute,
    period_start,
    periods_between,
    seconds_between,
    time_literal,
    to_instant,
)
from tallyard.operators.prepare import extract_patterns
from tests.support import at

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def evaluate_columns(spark, *columns) -> list:
    return list(spark.range(1).select(*columns).first())


def text_batch_strategy(*tokens: str):
    return st.lists(
        st.lists(st.sampled_from(tokens), max_size=7).map("".join),
        min_size=60,
        max_size=60,
    )


def test_normal_p_value_keeps_precision_for_extreme_z_scores(spark):
    z_scores = [0.0, 1e-9, -1.0, 1.959964, 8.0, 35.0, 1e3]
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
    actual = evaluate_columns(
        spark, *[tails.normal_two_sided_p_value(lit(z)) for z in z_scores]
    )
    assert actual == pytest.approx(expected, rel=1e-11, abs=0)


@pytest.mark.parametrize("x", [0.0, 1e-7, 0.5, 2.0, 90.0])
def test_p_values_match_closed_forms(spark, x):
    statistic = lit(x)
    actual = evaluate_columns(
        spark,
        tails.t_two_sided_p_value(statistic, lit(1)),
        tails.t_two_sided_p_value(-statistic, lit(2)),
        tails.chi_square_p_value(statistic, lit(2)),
        tails.f_test_p_value(statistic, lit(2), lit(9)),
    )
    expected = [
        1 - 2 * math.atan(x) / math.pi,
        1 - x / math.sqrt(2 + x * x),
        math.exp(-x / 2),
        (1 + 2 * x / 9) ** -4.5,
    ]
    assert actual == pytest.approx(expected, rel=1e-10, abs=0)


def test_t_p_value_converges_to_normal_for_large_degrees_of_freedom(spark):
    (actual,) = evaluate_columns(spark, tails.t_two_sided_p_value(lit(2.0), lit(1e9)))
    assert actual == pytest.approx(math.erfc(math.sqrt(2)), rel=1e-6)


def test_undefined_results_are_null(spark):
    null_col = lit(None).cast("double")
    undefined_cols = (
        safe_divide(lit(1), lit(0)),
        tails.normal_two_sided_p_value(null_col),
        tails.t_two_sided_p_value(lit(1), null_col),
    )
    assert evaluate_columns(spark, *undefined_cols) == [None] * 3


def test_aggregates_treat_rounding_error_as_zero(spark):
    constant_df = spark.range(0, 1001, numPartitions=7).select(lit(0.1).alias("x"))
    assert constant_df.agg(sample_variance("x")).first()[0] == 0
    assert constant_df.limit(1).agg(sample_variance("x")).first()[0] is None
    assert (
        spark.createDataFrame([(0.1,), (0.2,), (-0.3,)], "x double")
        .agg(sum_with_zero_tolerance("x"))
        .first()[0]
        == 0
    )


@few_examples
@given(text_batch_strategy("0", "1", "9", "10", "100", ".", ",", " ", "-", "e", "\n"))
def test_parse_number_matches_decimal_reference(spark, texts):
    def parse_in_python(text):
        if re.fullmatch(r"[0-9]+([.,][0-9]+)?", text.strip(" ")):
            value = Decimal(text.replace(",", "."))
            return float(value) if value <= 100 else None
        return None

    parsed_df = spark.createDataFrame(zip(texts), "text string").select(
        parse_number("text", 100)
    )
    assert [value for (value,) in parsed_df.collect()] == list(
        map(parse_in_python, texts)
    )


@few_examples
@given(text_batch_strategy("?", "?", "&", "#", "tag=", "TAG=", "x", "=", "\n"))
def test_url_parameter_pattern_matches_python_reference(spark, urls):
    def extract_in_python(url):
        params = url.partition("#")[0].partition("?")[2].split("&")
        return (
            next(
                (param[4:] for param in params if param.lower().startswith("tag=")), ""
            )
            or None
        )

    urls_df = spark.createDataFrame(zip(urls), "url string")
    result_df = extract_patterns(urls_df, "url", {"tag": url_parameter_pattern("tag")})
    assert [row["tag"] for row in result_df.collect()] == list(
        map(extract_in_python, urls)
    )


def test_render_template_treats_values_as_plain_text(spark):
    fields = {
        "a": lit("{b} %s"),
        "b": lit(0.25),
        "c": lit(None),
        "d": format_plain_number(lit(12345678.0)),
    }
    assert evaluate_columns(
        spark, render_template("100% {{{a}}} {b:.1f} {c} {d}", **fields)
    ) == ["100% {{b} %s} 0.3 n/a 12345678"]


def test_stable_id_distinguishes_field_boundaries_and_nulls(spark):
    pairs = [("a", "bc"), ("ab", "c"), ("abc", None), (None, "abc"), ("abc", "null")]
    assert len(
        set(evaluate_columns(spark, *[stable_id(*map(lit, pair)) for pair in pairs]))
    ) == len(pairs)


def test_time_functions_ignore_dst_gap_in_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    dst_gap_time = at("03-10 02:30:00.000007")
    ts = time_literal(dst_gap_time)
    actual = evaluate_columns(
        session,
        from_instant(to_instant(ts)),
        bucket_start(ts, HOUR),
        format_minute(ts),
        seconds_between(time_literal(at("03-10")), time_literal(at("03-11"))),
    )
    assert actual == [dst_gap_time, at("03-10 02:00"), "2024-03-10 02:30", 86400]


@pytest.mark.parametrize(
    ("grain", "start", "distance"),
    [
        ("day", date(2023, 12, 31), 61),
        ("week", date(2023, 12, 25), 9),
        ("month", date(2023, 12, 1), 3),
    ],
)
def test_calendar_periods(spark, grain, start, distance):
    first_period, last_period = (
        period_start(time_literal(ts), grain)
        for ts in (datetime(2023, 12, 31, 23), at("03-01"))
    )
    offset_matches = add_periods(first_period, lit(distance), grain) == last_period
    assert evaluate_columns(
        spark,
        first_period,
        periods_between(first_period, last_period, grain),
        offset_matches,
    ) == [start, distance, True]


def test_period_is_half_open():
    assert Period.parse("2024-02-28/2024-03-01").days() == [
        date(2024, 2, 28),
        date(2024, 2, 29),
    ]
    assert Period(at("02-28 12:00"), at("03-01 00:01")).whole_days() == Period(
        at("02-28"), at("03-02")
    )
    assert Period(at("02-28"), at("02-28")).days() == []
    assert floor_time(
        datetime(1969, 12, 31, 23, 59), timedelta(minutes=15)
    ) == datetime(1969, 12, 31, 23, 45)
    with pytest.raises(ValueError, match="before it starts"):
        Period(at("02-02"), at("02-01"))
