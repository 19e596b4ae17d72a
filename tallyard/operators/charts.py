"""Summary statistics for histograms and box plots. Rendering is left to the dashboard."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, least, lit, sqrt, when

from tallyard.functions.numbers import zero_if_null, safe_divide, weighted_mean
from tallyard.operators.grids import fill_gaps
from tallyard.operators.joins import join_group_stats
from tallyard.operators.quantiles import quantile, rank_distinct_values


def compute_histogram(
    df: DataFrame,
    value_col: str,
    bins: int,
    by: Sequence[str] = (),
    limits: tuple[float, float] | None = None,
) -> DataFrame:
    """Compute the ``count`` and ``share`` per group and equal-width ``bin`` (1-based), including empty bins.

    All groups share the same bin edges, from the minimum to the maximum value unless ``limits`` is given. Each
    bin includes its lower edge, and the last also includes its upper edge. Values outside the limits are
    clamped to the first or last bin. Without ``limits``, ``df`` is scanned twice.
    """
    low, high = (
        float(limit or 0)
        for limit in limits or df.agg(F.min(value_col), F.max(value_col)).first()
    )
    bin_offset = floor(safe_divide((col(value_col) - low) * bins, lit(high - low)))
    bin_number = greatest(least(bin_offset + 1, lit(bins)), lit(1)).cast("int")
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*by, bin_number.alias("bin"))
        .count()
    )

    def bin_edge(index: Column) -> Column:
        return low + (high - low) * index / bins

    return fill_gaps(counts, by, "bin", lit(1), lit(1), lit(bins)).select(
        *by,
        "bin",
        bin_edge(col("bin") - 1).alias("bin_low"),
        bin_edge(col("bin")).alias("bin_high"),
        "count",
        safe_divide("count", F.sum("count").over(Window.partitionBy(*by))).alias(
            "share"
        ),
    )


def compute_box_plot_stats(
    df: DataFrame, value_col: str, by: Sequence[str] = (), factor: float = 1.5
) -> DataFrame:
    """Compute each group's ``count``, ``mean``, ``sd``, exact quartiles, whiskers within Tukey's fences and
    number of ``outliers`` beyond them. ``df`` is scanned once; later steps use only its distinct values.
    """
    ranked_df = rank_distinct_values(df, value_col, by)
    x, weight = col("value"), col("weight")
    group_stats = ranked_df.groupBy(*by).agg(
        weighted_mean(x, weight).alias("mean"),
        quantile(0.25).alias("q1"),
        quantile(0.5).alias("median"),
        quantile(0.75).alias("q3"),
    )
    fence_offset = factor * (col("q3") - col("q1"))
    is_within_fences = x.between(col("q1") - fence_offset, col("q3") + fence_offset)
    box_stats = (
        join_group_stats(ranked_df.select(*by, "value", "weight"), group_stats, by)
        .groupBy(*group_stats.columns)
        .agg(
            F.sum(weight).alias("count"),
            sqrt(
                safe_divide(
                    F.sum(weight * F.pow(x - col("mean"), 2)), F.sum(weight) - 1
                )
            ).alias("sd"),
            F.min(when(is_within_fences, x)).alias("whisker_low"),
            F.max(when(is_within_fences, x)).alias("whisker_high"),
            zero_if_null(F.sum(when(~is_within_fences, weight))).alias("outliers"),
        )
    )
    return box_stats.select(
        *by,
        "count",
        "mean",
        "sd",
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        "outliers",
    )
