"""Sequential testing for live experiments, allowing daily monitoring and early stopping.

Under the null hypothesis, an arm's expected share of each day's first-time buyers equals its share of the users at
risk (those who have not bought yet). The cumulative observed minus expected count is the log-rank score. Its likelihood
ratio, mixed over a normal prior on the effect, is unlikely ever to grow large by chance (Robbins, "Statistical Methods
Related to the Law of the Iterated Logarithm", 1970).
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lag, lit, log1p, sqrt

from tallyard.functions.numbers import zero_if_null, safe_divide
from tallyard.operators.significance import aggregate_with_control


def sequential_log_rank(
    cumulative_counts: DataFrame,
    control: str | Column,
    by: Sequence[str],
    alpha: float,
    effect_scale: float,
) -> DataFrame:
    """Compare each arm's first-purchase rate with the control's, as of the end of each day.

    ``cumulative_counts`` has cumulative ``users`` and ``buyers`` per ``by`` group, ``arm`` and ``event_date``.
    ``p_value`` is non-increasing, and under the null hypothesis the probability that ``decided`` is ever true is at
    most about ``alpha``. The confidence intervals for ``log_rate_ratio`` likewise hold simultaneously across all days;
    they are null until a purchase occurs while both arms have users at risk. The test reaches significance fastest
    for log rate ratios near ``effect_scale``.
    """
    if not 0 < alpha < 1 or effect_scale <= 0:
        raise ValueError(
            "alpha must lie between 0 and 1, and effect_scale must be positive"
        )
    arm_window = Window.partitionBy(*by, "arm").orderBy("event_date")
    prev_buyers = zero_if_null(lag("buyers").over(arm_window))
    daily = cumulative_counts.withColumns(
        {"waiting": col("users") - prev_buyers, "won": col("buyers") - prev_buyers}
    )
    aggregates = {name: F.sum(name) for name in ("users", "buyers", "waiting", "won")}

    at_risk, conversions = (
        col(f"{name}_control") + col(f"{name}_arm") for name in ("waiting", "won")
    )
    arm_share = safe_divide("waiting_arm", at_risk)
    daily_terms = {
        "excess_buyers": col("won_arm") - conversions * arm_share,
        "variance": conversions
        * arm_share
        * (1 - arm_share)
        * safe_divide(at_risk - conversions, at_risk - 1),
    }
    scored = aggregate_with_control(
        daily, aggregates, control, [*by, "event_date"]
    ).withColumns(
        {
            name: F.sum(zero_if_null(term)).over(arm_window)
            for name, term in daily_terms.items()
        }
    )

    excess = col("excess_buyers")
    variance = col("variance")
    precision = variance + effect_scale**-2
    penalty = log1p(variance * effect_scale**2)
    max_log_likelihood_ratio = F.max((excess * excess / precision - penalty) / 2).over(
        arm_window
    )
    p_value = exp(-greatest(max_log_likelihood_ratio, lit(0.0)))
    margin = sqrt(precision * (penalty - 2 * math.log(alpha)))
    return scored.select(
        *by,
        "arm",
        "event_date",
        *[
            f"{name}_{side}"
            for side in ("control", "arm")
            for name in ("users", "buyers")
        ],
        "excess_buyers",
        safe_divide(excess, variance).alias("log_rate_ratio"),
        safe_divide(excess - margin, variance).alias("ci_low"),
        safe_divide(excess + margin, variance).alias("ci_high"),
        p_value.alias("p_value"),
        (p_value < alpha).alias("decided"),
    )
