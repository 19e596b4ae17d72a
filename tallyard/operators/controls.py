"""Counterfactual estimates for incidents and treatments when no experiment is available."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    asc,
    avg,
    col,
    count_if,
    desc,
    explode,
    get,
    last,
    lit,
    sqrt,
    struct,
    transform,
    when,
)

from tallyard.functions.numbers import zero_if_null, safe_divide
from tallyard.functions.time import Period
from tallyard.operators.grids import reindex_to_grid
from tallyard.operators.joins import join_group_stats


def estimate_loss_from_controls(
    daily: DataFrame,
    affected: DataFrame,
    unit: str,
    pre_period: Period,
    post_period: Period,
) -> DataFrame:
    """Estimate each ``affected`` unit's daily loss per metric in ``post_period``, using all other units as controls.

    ``daily`` has a ``value`` per ``unit``, ``metric`` and ``event_date``; missing rows count as 0. ``affected`` has one
    row per unit and metric. The ``expected`` value is the control total, scaled to the unit's size in ``pre_period``.
    ``noise`` is the root mean square of the loss in ``pre_period`` and indicates how large a loss can arise by chance.
    """
    series_keys = [unit, "metric"]
    date_keys = ["metric", "event_date"]
    controls = (
        daily.join(affected, series_keys, "anti")
        .groupBy(*date_keys)
        .agg(F.sum("value").alias("controls"))
    )
    grid = affected.withColumn(
        "event_date", explode(lit([*pre_period.days(), *post_period.days()]))
    )
    with_controls = (
        reindex_to_grid(grid, daily)
        .join(controls, date_keys, "left")
        .withColumn("controls", zero_if_null("controls"))
    )

    def pre_period_only(value: Column) -> Column:
        return when(pre_period.touches("event_date"), value)

    series_window = Window.partitionBy(*series_keys)
    unit_baseline, control_baseline = (
        F.sum(pre_period_only(col(name))).over(series_window)
        for name in ("value", "controls")
    )
    actual = col("value").cast("double")
    expected = safe_divide(
        col("controls").cast("double") * unit_baseline, control_baseline
    )
    return (
        with_controls.withColumns(
            {"actual": actual, "expected": expected, "lost": expected - actual}
        )
        .withColumn(
            "noise", sqrt(avg(pre_period_only(F.pow("lost", 2))).over(series_window))
        )
        .filter(post_period.touches("event_date"))
        .withColumn(
            "cumulative_lost", F.sum("lost").over(series_window.orderBy("event_date"))
        )
        .select(
            *series_keys,
            "event_date",
            "actual",
            "expected",
            "lost",
            "cumulative_lost",
            "noise",
        )
    )


def match_nearest_neighbours(
    units: DataFrame, treated: str, score: str, outcome: str, strata: Sequence[str]
) -> DataFrame:
    """Return the ``treated`` units with the count, distance, mean score and mean outcome of their matched controls.

    Each unit is matched to all untreated units in its stratum that are nearest in ``score``, including ties above and
    below. Matching is with replacement, and ``strata`` are compared with null-safe equality. If a stratum has no
    controls, ``matches`` is 0 and ``distance``, ``match_score`` and ``match_outcome`` are null.

    Matching runs on each stratum's distinct scores, so ties never expand into pairs of units.
    """
    is_control = ~col(treated)
    per_score = units.groupBy(*strata, score).agg(
        count_if(is_control).alias("units"),
        F.sum(when(is_control, col(outcome).cast("double"))).alias("outcomes"),
    )
    control_stats = when(
        col("units") > 0, struct(col(score).alias("score"), "units", "outcomes")
    )
    neighbours = [
        last(control_stats, True).over(
            Window.partitionBy(*strata).orderBy(order(score))
        )
        for order in (asc, desc)
    ]

    def distance_to(neighbour: Column) -> Column:
        return F.abs(neighbour["score"] - col(score))

    def sum_over_matches(get_value: Callable[[Column], Column]) -> Column:
        return zero_if_null(get_value(get("nearest", 0))) + zero_if_null(
            get_value(get("nearest", 1))
        )

    match_count = sum_over_matches(lambda neighbour: neighbour["units"])
    match_stats = (
        per_score.withColumn("sides", array(*neighbours))
        .withColumn("sides", array_distinct(array_compact("sides")))
        .withColumn("distance", array_min(transform("sides", distance_to)))
        .withColumn(
            "nearest",
            F.filter(
                "sides", lambda neighbour: distance_to(neighbour) == col("distance")
            ),
        )
        .select(
            *strata,
            score,
            match_count.alias("matches"),
            "distance",
            safe_divide(
                sum_over_matches(
                    lambda neighbour: neighbour["units"] * neighbour["score"]
                ),
                match_count,
            ).alias("match_score"),
            safe_divide(
                sum_over_matches(lambda neighbour: neighbour["outcomes"]), match_count
            ).alias("match_outcome"),
        )
    )
    return join_group_stats(units.filter(treated), match_stats, [*strata, score])
