"""Arithmetic helpers that return null for undefined results instead of NaN, infinity or an error."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide, var_samp, when

from tallyard.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(38,2)"

# Relative tolerance below which a difference between doubles is treated as rounding error.
FLOAT_TOLERANCE = 1e-12


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def positive_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is positive, otherwise null."""
    return when(as_column(value) > 0, as_column(value))


def relative_change(value: ColumnOrName, baseline: ColumnOrName) -> Column:
    """Return ``value / baseline - 1``, or null if the baseline is 0."""
    return safe_divide(value, baseline) - 1


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(as_column(value), lit(0))


def to_money(amount: ColumnOrName) -> Column:
    """Cast an amount to a decimal with two decimal places, treating null as 0."""
    return zero_if_null(amount).cast(MONEY_TYPE)


def money_sum(amount: ColumnOrName) -> Column:
    """Aggregate: return the exact sum of the amounts, or 0 if there are none."""
    return to_money(F.sum(amount))


def widen_to_decimal(value: ColumnOrName) -> Column:
    """Promote integers to decimals to avoid overflow and precision loss in products. Doubles are unchanged."""
    return as_column(value) * lit(Decimal(1))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate: return the frequency-weighted mean, or null if the total weight is 0 or null."""
    return safe_divide(
        F.sum(as_column(value) * widen_to_decimal(weight)), F.sum(weight)
    )


def has_multiple_values(value: ColumnOrName) -> Column:
    """Aggregate: check whether the group has at least two distinct values."""
    return F.min(value) < F.max(value)


def sample_variance(value: ColumnOrName) -> Column:
    """Aggregate: return the sample variance, which is null for a single value and exactly 0 for identical values.

    ``var_samp`` alone can leave rounding error for identical values, which a statistical test would treat as variance.
    """
    return when(has_multiple_values(value), var_samp(value)).when(count(value) > 1, 0.0)


def sum_with_zero_tolerance(value: ColumnOrName) -> Column:
    """Aggregate: sum doubles, returning exactly 0 when the terms cancel to within ``FLOAT_TOLERANCE``."""
    return when(
        F.abs(F.sum(value)) > FLOAT_TOLERANCE * F.sum(F.abs(value)), F.sum(value)
    ).otherwise(0.0)
