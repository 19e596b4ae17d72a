"""Distributions of call wait time and talk time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyard.operators.agents import HAS_VALID_WAIT, IS_INBOUND
from tallyard.operators.charts import compute_box_plot_stats, compute_histogram
from tallyard.operators.quantiles import approximate_quantiles
from tallyard.sources.warehouse import Warehouse


def wait_time_histogram(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Compute a wait time histogram per call direction, using the same bin edges for all directions."""
    warehouse = Warehouse(spark, data_dir)
    # Duplicates do not affect the min or max, so this scan skips deduplication.
    bounds = (
        warehouse.table("call_log")
        .filter(HAS_VALID_WAIT)
        .agg(F.min("wait_s"), F.max("wait_s"))
        .first()
    )
    wait_times = warehouse.distinct(
        "call_log", "direction", "wait_s", where=HAS_VALID_WAIT
    )
    return compute_histogram(
        wait_times, "wait_s", bins, ["direction"], bounds
    ).withColumnRenamed("count", "calls")


def talk_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the talk time of answered calls, per centre and direction."""
    group_cols = ["centre_id", "direction"]
    answered = Warehouse(spark, data_dir).distinct(
        "call_log", *group_cols, "talk_s", where="NOT is_missed AND talk_s >= 0"
    )
    return compute_box_plot_stats(answered, "talk_s", group_cols).withColumnRenamed(
        "count", "calls"
    )


def approx_wait_percentiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p50, p90 and p99 inbound wait time per centre and overall (null ``centre_id``)."""
    predicate = f"{IS_INBOUND} AND {HAS_VALID_WAIT}"
    wait_times = Warehouse(spark, data_dir).distinct(
        "call_log", "centre_id", "wait_s", where=predicate
    )
    quantile_exprs = approximate_quantiles(
        "wait_s", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, rank_error
    )
    return wait_times.rollup("centre_id").agg(
        count("*").alias("calls"), *quantile_exprs
    )
