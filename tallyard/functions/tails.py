"""Tail probabilities of the normal, t, chi-square and F distributions.

Spark SQL has no special functions, but Spark ships Apache Commons Math. Calling it through ``reflect``
keeps the p-value computation in the JVM. The result is null if any argument is null.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, reflect, try_divide, when

from tallyard.functions.columns import ColumnOrName, as_column


def normal_two_sided_p_value(z: ColumnOrName) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return _call_special_function("Erf", "erfc", F.abs(z) / math.sqrt(2))


def t_two_sided_p_value(t: ColumnOrName, df: ColumnOrName) -> Column:
    """Return the two-sided p-value of ``t`` under the t distribution with ``df`` degrees of freedom."""
    return f_test_p_value(F.pow(t, 2), lit(1), df)


def chi_square_p_value(statistic: ColumnOrName, df: ColumnOrName) -> Column:
    """Return the upper-tail probability of the chi-square distribution."""
    return _call_special_function(
        "Gamma", "regularizedGammaQ", as_column(df) / 2, as_column(statistic) / 2
    )


def f_test_p_value(
    statistic: ColumnOrName, df_between: ColumnOrName, df_within: ColumnOrName
) -> Column:
    """Return the upper-tail probability of the F distribution."""
    f = as_column(statistic)
    dfn = as_column(df_between)
    dfd = as_column(df_within)
    total = dfd + dfn * f
    # For a small statistic, dfd / total is so close to 1 that it loses precision, so use its complement.
    lower_tail = _call_special_function(
        "Beta", "regularizedBeta", try_divide(dfn * f, total), dfn / 2, dfd / 2
    )
    upper_tail = _call_special_function(
        "Beta", "regularizedBeta", try_divide(dfd, total), dfd / 2, dfn / 2
    )
    return when(f < 1, 1 - lower_tail).otherwise(upper_tail)


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    result = reflect(
        lit(f"org.apache.commons.math3.special.{class_name}"),
        lit(method_name),
        *double_args,
    )
    return when(
        reduce(and_, [arg.isNotNull() for arg in double_args]), result.cast("double")
    )
