"""Exact quantiles and ranks for groups of any size.

Spark's ``percentile`` keeps all distinct values of a group in one task's memory. This module instead
counts each value first, then computes the cumulative counts in parallel.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, percentile_approx, when

from tallyard.functions.columns import ColumnOrName, as_column, alias_columns
from tallyard.operators.joins import join_group_stats
from tallyard.operators.ordering import SortedBlocks


def rank_distinct_values(
    df: DataFrame,
    value: ColumnOrName,
    by: Sequence[str] = (),
    extra_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per group and distinct non-null ``value``.

    ``weight`` is the number of rows with that value, ``below`` the number with a lower value and ``size`` the
    group total. ``extra_aggs`` are additional aggregates over the rows with that value.
    """
    counts = (
        df.filter(as_column(value).isNotNull())
        .groupBy(*by, as_column(value).alias("value"))
        .agg(count("*").alias("weight"), *alias_columns(extra_aggs or {}))
    )
    return (
        SortedBlocks.of(counts, by, ["value"])
        .with_sums(col("weight"), before="below", total="size")
        .frame
    )


def quantile(level: float | Column) -> Column:
    """Aggregate :func:`rank_distinct_values` output into a linearly interpolated quantile, as a double.

    The position uses decimal arithmetic, so a quantile that falls on an observed value returns exactly that value.
    If ``level`` is a column, it must be constant within each group.
    """
    if not isinstance(level, Column):
        if not 0 <= level <= 1:
            raise ValueError(f"a quantile's level lies between 0 and 1, not at {level}")
        level = lit(Decimal(str(level)))
    position = level.cast("decimal(13,12)") * (col("size") - 1)

    def value_at(index: Column) -> Column:
        return F.max(when(col("below") <= index, col("value").cast("double")))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max((position - floor(position)).cast("double"))


def compute_quantiles(
    df: DataFrame,
    value: ColumnOrName,
    levels: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact quantiles per group, with one column per named level. Groups with only nulls are omitted."""
    columns = {name: quantile(level) for name, level in levels.items()}
    return rank_distinct_values(df, value, by).groupBy(*by).agg(*alias_columns(columns))


def approximate_quantiles(
    value: ColumnOrName, levels: Mapping[str, float], rank_error: float
) -> list[Column]:
    """Build aggregates that return an observed value within ``rank_error`` of each level, using a bounded-size sketch."""
    estimates = percentile_approx(value, list(levels.values()), int(1 / rank_error))
    return [estimates[index].alias(name) for index, name in enumerate(levels)]


def with_mid_rank(
    df: DataFrame, value: str, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based rank within its group, assigning tied values their average rank."""
    mid_rank = col("below") + (col("weight") + 1) / 2
    ranks = rank_distinct_values(df, value, by).select(
        *by, col("value").alias(value), mid_rank.alias(name)
    )
    return join_group_stats(df, ranks, [*by, value])
