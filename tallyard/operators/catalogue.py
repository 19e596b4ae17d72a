"""Catalogue sales analysis. ``sales`` must have an ``amount`` column and be deduplicated."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    covar_pop,
    dense_rank,
    desc,
    greatest,
    lag,
    least,
    lit,
    max_by,
    min_by,
    sqrt,
    struct,
    var_pop,
    when,
)

from tallyard.functions.columns import alias_columns
from tallyard.functions.numbers import (
    to_money,
    money_sum,
    zero_if_null,
    positive_or_null,
    safe_divide,
    relative_change,
    has_multiple_values,
)
from tallyard.operators.grids import fill_gaps
from tallyard.operators.quantiles import with_mid_rank
from tallyard.operators.reshape import unpivot
from tallyard.operators.significance import both_have_min_size, moments, with_t_test


def sales_trend(
    sales: DataFrame, by: Sequence[str], year_col: str = "sales_year"
) -> DataFrame:
    """Compute distinct ``titles`` sold, ``amount`` and ``growth`` for every year from a group's first to its last."""
    yearly_sales = sales.groupBy(*by, year_col).agg(
        count_distinct("title_id").alias("titles"), money_sum("amount").alias("amount")
    )
    previous_amount = lag("amount").over(Window.partitionBy(*by).orderBy(year_col))
    return fill_gaps(yearly_sales, by, year_col, lit(1)).withColumn(
        "growth", relative_change("amount", positive_or_null(previous_amount))
    )


def lifecycle(
    sales: DataFrame, entity_keys: Sequence[str], year_col: str = "sales_year"
) -> DataFrame:
    """Return each entity's first, peak and last year with positive sales. Ties for the peak go to the earliest year."""
    active_years = (
        sales.groupBy(*entity_keys, year_col)
        .agg(F.sum("amount").alias("amount"))
        .filter(col("amount") > 0)
    )
    return active_years.groupBy(*entity_keys).agg(
        F.min(year_col).alias("first_year"),
        min_by(year_col, struct(-col("amount"), year_col)).alias("peak_year"),
        F.max(year_col).alias("last_year"),
        (F.max(year_col) - F.min(year_col) + 1).alias("lifespan"),
        to_money(F.max("amount")).alias("peak_amount"),
    )


def compute_market_share(
    sales: DataFrame, market_col: str, dimensions: Sequence[str]
) -> DataFrame:
    """Compute the ``amount``, ``share`` and dense rank (``position``) of each category per market and dimension."""
    long_df = unpivot(
        sales,
        [market_col, "amount"],
        {name: name for name in dimensions},
        "dimension",
        "category",
    )
    totals = long_df.groupBy(market_col, "dimension", "category").agg(
        money_sum("amount").alias("amount")
    )
    market_window = Window.partitionBy(market_col, "dimension")
    return totals.withColumns(
        {
            "share": safe_divide("amount", F.sum("amount").over(market_window)),
            "position": dense_rank().over(market_window.orderBy(desc("amount"))),
        }
    )


def compute_correlation(
    df: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute Pearson and Spearman correlations over the non-null ``pairs``; null if either column is constant.

    ``df`` is scanned once to rank each column and once more for the result.
    """
    pairs = df.select(*by, x, y).dropna(subset=[x, y])
    ranked_df = with_mid_rank(with_mid_rank(pairs, x, "_x_rank", by), y, "_y_rank", by)

    def pearson(a: str, b: str) -> Column:
        return when(
            has_multiple_values(a) & has_multiple_values(b),
            safe_divide(covar_pop(a, b), sqrt(var_pop(a) * var_pop(b))),
        )

    return ranked_df.groupBy(*by).agg(
        count("*").alias("pairs"),
        pearson(x, y).alias("pearson"),
        pearson("_x_rank", "_y_rank").alias("spearman"),
    )


def compute_factor_effects(
    items: DataFrame, outcome_col: str, factors: Sequence[str]
) -> DataFrame:
    """Compute Welch's t-test and the ``effect_size`` for each ``level`` of each ``factor`` against all other items.

    The two samples are named ``level`` and ``others``. The moments of ``others`` are pooled from the remaining
    levels, so the items are aggregated only once. The results show association, not causation.
    """
    long_df = unpivot(
        items,
        [outcome_col],
        {name: col(name).cast("string") for name in factors},
        "factor",
        "level",
    )
    extra_aggregations = {
        "total": F.sum(outcome_col),
        "least": F.min(outcome_col),
        "greatest": F.max(outcome_col),
    }
    level_stats = long_df.groupBy("factor", "level").agg(
        *alias_columns({**moments(outcome_col), **extra_aggregations})
    )

    factor_window = Window.partitionBy("factor")
    # Aggregate the preceding and following levels, since subtracting a dominant level from the total loses precision.
    other_level_windows = [
        factor_window.orderBy(sort_order("level")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        for sort_order in (asc, desc)
    ]

    def aggregate_over_windows(agg_func: Callable, value: Column) -> list[Column]:
        return [agg_func(value).over(window) for window in other_level_windows]

    def sum_other_levels(value: Column) -> Column:
        preceding_sum, following_sum = aggregate_over_windows(F.sum, value)
        return zero_if_null(preceding_sum) + zero_if_null(following_sum)

    n, reference_mean = col("n"), col("centre")
    sum_squares = zero_if_null("var") * (n - 1) + n * F.pow(
        col("mean") - reference_mean, 2
    )
    others_min = least(*aggregate_over_windows(F.min, col("least")))
    others_max = greatest(*aggregate_over_windows(F.max, col("greatest")))
    pooled_stats = level_stats.withColumn(
        "centre", max_by("mean", struct("n", "level")).over(factor_window)
    ).withColumns(
        {
            "n_others": sum_other_levels(n),
            "mean_others": safe_divide(
                sum_other_levels(col("total")), sum_other_levels(n)
            ),
            "squares": sum_other_levels(sum_squares),
            "others_vary": others_min < others_max,
        }
    )
    others_sum_squares = col("squares") - col("n_others") * F.pow(
        col("mean_others") - reference_mean, 2
    )
    variance = safe_divide(
        when(col("others_vary"), greatest(others_sum_squares, lit(0.0))).otherwise(0.0),
        col("n_others") - 1,
    )
    sample_stats = pooled_stats.withColumnsRenamed(
        {"n": "n_level", "mean": "mean_level", "var": "var_level"}
    ).withColumn("var_others", when(both_have_min_size(2, "others", "level"), variance))
    effect_size = safe_divide(
        "difference", sqrt((col("var_level") + col("var_others")) / 2)
    )
    return with_t_test(sample_stats, "others", "level").select(
        "factor",
        "level",
        "n_level",
        "mean_level",
        "mean_others",
        effect_size.alias("effect_size"),
        "t",
        "p_value",
    )
