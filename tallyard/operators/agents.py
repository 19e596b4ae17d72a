"""Efficiency metrics for call-centre agents. ``calls`` must be deduplicated."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    when,
)

from tallyard.functions.numbers import zero_if_null, positive_or_null, safe_divide
from tallyard.functions.time import day_of
from tallyard.operators.quantiles import quantile, rank_distinct_values
from tallyard.operators.reshape import unpivot

IS_INBOUND = "direction = 'in'"
HAS_VALID_WAIT = "wait_s >= 0"
HAS_AGENT = "agent_id IS NOT NULL"

# Maps each criterion to the call count column that gives its sample size.
CRITERIA = {
    "missed_share": "judged_calls",
    "mean_wait": "timed_calls",
    "outbound_per_day": "outbound",
}
HIGHER_IS_BETTER = ("outbound_per_day",)


def agent_metrics(calls: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute workload and efficiency metrics per group, such as per agent or per centre, agent and week.

    ``missed_share`` covers inbound calls with a known outcome (``judged_calls``), and ``mean_wait`` those with
    a valid wait time (``timed_calls``). ``outbound_per_day`` is averaged over days with at least one call.
    """
    is_inbound = expr(IS_INBOUND)
    outbound_count = count_if(col("direction") == "out")
    missed_flag = when(is_inbound, col("is_missed").cast("int"))
    wait_seconds = when(is_inbound & expr(HAS_VALID_WAIT), col("wait_s"))
    active_days = count_distinct(day_of("ts"))
    return calls.groupBy(*by).agg(
        count("*").alias("calls"),
        count_if(is_inbound).alias("inbound"),
        outbound_count.alias("outbound"),
        avg(missed_flag).alias("missed_share"),
        avg(wait_seconds).alias("mean_wait"),
        zero_if_null(F.sum(when(~col("is_missed"), positive_or_null("talk_s")))).alias(
            "talk_seconds"
        ),
        active_days.alias("active_days"),
        safe_divide(outbound_count, active_days).alias("outbound_per_day"),
        count(missed_flag).alias("judged_calls"),
        count(wait_seconds).alias("timed_calls"),
    )


def efficiency_criteria(
    calls: DataFrame, by: Sequence[str], min_calls: int
) -> DataFrame:
    """Compute the three efficiency criteria per group. Each is null if based on fewer than ``min_calls`` calls."""
    criteria_cols = [
        when(col(count_col) >= min_calls, col(name)).alias(name)
        for name, count_col in CRITERIA.items()
    ]
    return agent_metrics(calls, by).select(*by, *criteria_cols)


def efficiency_thresholds(
    criteria: DataFrame,
    upper_quantile: float,
    lower_quantile: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the number of ``agents``, their ``median``, a ``threshold`` and the ``agents_beyond`` it per group and ``criterion``.

    The threshold uses ``lower_quantile`` for criteria where higher is better, and ``upper_quantile`` otherwise.
    """
    long_df = unpivot(
        criteria, by, {name: name for name in CRITERIA}, "criterion", "value"
    )
    higher_is_better = col("criterion").isin(*HIGHER_IS_BETTER)
    level = (
        when(higher_is_better, lower_quantile)
        .otherwise(upper_quantile)
        .cast("decimal(13,12)")
    )
    # Tied values are strictly beyond a quantile if and only if all their ranks are beyond the quantile's rank.
    threshold_rank = level * (col("size") - 1)
    first_rank = col("below")
    last_rank = col("below") + col("weight") - 1
    is_breach = when(higher_is_better, last_rank < threshold_rank).otherwise(
        first_rank > threshold_rank
    )
    return (
        rank_distinct_values(long_df, "value", [*by, "criterion"])
        .groupBy(*by, "criterion")
        .agg(
            F.sum("weight").alias("agents"),
            quantile(0.5).alias("median"),
            quantile(level).alias("threshold"),
            zero_if_null(F.sum(when(is_breach, col("weight")))).alias("agents_beyond"),
        )
    )


def threshold_breaches(thresholds: Mapping[str, float | None]) -> dict[str, Column]:
    """Return a flag per criterion for values strictly worse than the threshold; false if either is missing."""
    flags = {}
    for name in CRITERIA:
        threshold = lit(thresholds.get(name)).cast("double")
        flags[name] = coalesce(
            (
                col(name) < threshold
                if name in HIGHER_IS_BETTER
                else col(name) > threshold
            ),
            lit(False),
        )
    return flags
