"""Multiple testing corrections.

``methods`` maps each output column name to ``bonferroni``, ``holm`` (step-down; both control the family-wise
error rate) or ``bh`` (Benjamini-Hochberg step-up; controls the false discovery rate). The non-null
values of ``p_value`` within each ``family`` group are corrected together; nulls stay null.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    least,
    lit,
    row_number,
    when,
    xxhash64,
)

from tallyard.functions.numbers import safe_divide
from tallyard.operators.ordering import SortedBlocks

CorrectionMethod = Literal["bonferroni", "holm", "bh"]


def adjust_p_values(
    results: DataFrame,
    methods: Mapping[str, CorrectionMethod],
    family: Sequence[str] = (),
) -> DataFrame:
    """Add adjusted p-values for small test families, such as an experiment's arms and metrics."""
    family_window = Window.partitionBy(*family)
    rank_window = family_window.orderBy(asc_nulls_last("p_value"))
    ranked = results.withColumns(
        {
            "_rank": row_number().over(rank_window),
            "_tests": count("p_value").over(family_window),
        }
    )
    monotonicity_fns = {
        "bonferroni": lambda scaled: scaled,
        "holm": lambda scaled: F.max(scaled).over(family_window.orderBy("_rank")),
        "bh": lambda scaled: F.min(scaled).over(family_window.orderBy(desc("_rank"))),
    }
    adjusted = {}
    for name, method in methods.items():
        scaled = _scale_p_value(method, col("_rank"))
        adjusted[name] = _cap_p_value(monotonicity_fns[method](scaled))
    return ranked.withColumns(adjusted).drop("_rank", "_tests")


def adjust_many_p_values(
    results: DataFrame,
    methods: Mapping[str, CorrectionMethod],
    family: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`adjust_p_values`, but for families that grow with the data, such as one test per agent."""
    # Break ties with a hash to spread equal p-values across blocks. Any tie order gives the same adjusted values.
    with_tiebreaker = results.withColumn("_tie", xxhash64(*results.columns))
    blocks = SortedBlocks.of(with_tiebreaker, family, ["p_value", "_tie"])
    blocks = blocks.with_sums(
        col("p_value").isNotNull().cast("int"), before="_before", total="_tests"
    ).stored()
    adjusted = {}
    for name, method in methods.items():
        scaled = _scale_p_value(method, col("_before") + 1)
        if method == "holm":
            blocks = blocks.with_max_so_far(name, scaled)
        elif method == "bh":
            blocks = blocks.with_min_from_here(name, scaled)
        adjusted[name] = _cap_p_value(scaled if method == "bonferroni" else col(name))
    return blocks.frame.withColumns(adjusted).select(*results.columns, *methods)


def is_significant(p_value: str, alpha: float) -> Column:
    """Return whether the p-value is below ``alpha``, or false if it is null."""
    return coalesce(col(p_value) < alpha, lit(False))


def _scale_p_value(method: CorrectionMethod, rank: Column) -> Column:
    num_tests = col("_tests")
    factors = {
        "bonferroni": num_tests,
        "holm": num_tests - rank + 1,
        "bh": safe_divide(num_tests, rank),
    }
    if method not in factors:
        raise ValueError(f"method must be one of {', '.join(factors)}, not {method!r}")
    return col("p_value") * factors[method]


def _cap_p_value(adjusted: Column) -> Column:
    return when(col("p_value").isNotNull(), least(adjusted, lit(1.0)))
