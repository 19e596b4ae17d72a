"""RFM (recency, frequency, monetary value) scoring and segmentation of buyers."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, explode, lit, size, when

from tallyard.functions.columns import alias_columns
from tallyard.functions.metrics import HAS_USER, IS_PAID
from tallyard.functions.numbers import to_money, money_sum
from tallyard.functions.time import day_of
from tallyard.operators.joins import join_group_stats
from tallyard.operators.ordering import SortedBlocks
from tallyard.operators.reshape import unpivot
from tallyard.session import materialize


def segment_buyers(purchases: DataFrame, as_of: Sequence[date]) -> DataFrame:
    """Compute each buyer's RFM metrics, 1-5 scores and ``segment`` from their paid orders before each ``as_of`` date.

    A buyer is ``loyal`` if both recent and high-value, ``promising`` if only recent, ``at_risk`` if only high-value,
    and otherwise ``lapsed``.
    """
    dates = lit(sorted(set(as_of))).cast("array<date>")
    orders = (
        purchases.filter(HAS_USER)
        .filter(IS_PAID)
        .distinct()
        .withColumn("orders", lit(1))
    )
    aggregates = (
        F.max("ts").alias("ts"),
        F.sum("orders").alias("orders"),
        money_sum("revenue").alias("revenue"),
    )
    # Pre-aggregate orders between consecutive as-of dates before exploding them across all later dates.
    by_interval = orders.groupBy(
        "user_id", size(F.filter(dates, lambda day: day <= day_of("ts"))).alias("past")
    )
    exploded = by_interval.agg(*aggregates).withColumn(
        "as_of", explode(F.slice(dates, col("past") + 1, size(dates)))
    )
    recency = datediff("as_of", day_of("ts")).alias("recency_days")
    buyers = (
        exploded.groupBy("as_of", "user_id")
        .agg(*aggregates)
        .select("as_of", "user_id", recency, "orders", "revenue")
    )

    measures = {
        "r_score": to_money(-col("recency_days")),
        "f_score": to_money("orders"),
        "m_score": col("revenue"),
    }
    is_recent = col("r_score") >= 3
    is_high_value = col("f_score") + col("m_score") >= 7
    segment = (
        when(is_recent & is_high_value, "loyal")
        .when(is_recent, "promising")
        .when(is_high_value, "at_risk")
    )
    return with_quantile_scores(materialize(buyers), measures, 5, ["as_of"]).withColumn(
        "segment", segment.otherwise("lapsed")
    )


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], num_bins: int, by: Sequence[str]
) -> DataFrame:
    """Score each measure from 1 to ``num_bins`` by the fraction of its group with a strictly lower value.

    Ties get the same score. Measures must share one type and contain no nulls. Only distinct values are ranked, to
    find the lower threshold of each bin, and rows are then compared with those thresholds.
    """
    value_counts = (
        unpivot(df, by, measures, "measure", "value")
        .groupBy(*by, "measure", "value")
        .count()
    )
    ranked = (
        SortedBlocks.of(value_counts, [*by, "measure"], ["value"])
        .with_sums(col("count"), "below", "all")
        .frame
    )

    def compute_thresholds(name: str) -> Column:
        conditions = [
            num_bins * col("below") >= i * col("all") for i in range(num_bins)
        ]
        return array(
            *[
                F.min(when(condition & (col("measure") == name), col("value")))
                for condition in conditions
            ]
        )

    def compute_score(name: str) -> Column:
        return size(F.filter(name, lambda threshold: threshold <= measures[name]))

    with_thresholds = join_group_stats(
        df,
        ranked.groupBy(*by).agg(
            *alias_columns({name: compute_thresholds(name) for name in measures})
        ),
        by,
    )
    return with_thresholds.withColumns({name: compute_score(name) for name in measures})
