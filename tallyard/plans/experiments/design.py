"""Experiment design: arm assignment, power analysis and A/A validation."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from tallyard.functions.metrics import HAS_USER, IS_PAID, LIKES, VIEWS
from tallyard.functions.numbers import zero_if_null, safe_divide
from tallyard.functions.time import Period, time_literal
from tallyard.operators import enrolment
from tallyard.operators.charts import compute_histogram
from tallyard.operators.counting import count_distinct_ids
from tallyard.operators.effects import compute_mde
from tallyard.operators.graph import find_contact_groups
from tallyard.operators.joins import scalar
from tallyard.operators.multiplicity import is_significant
from tallyard.operators.resampling import run_aa_tests, simulate_power
from tallyard.operators.reshape import unpivot_metrics
from tallyard.plans.defaults import ALPHA, AS_OF
from tallyard.sources.sinks import OutputDirectory
from tallyard.sources.warehouse import Warehouse

P_VALUE_BINS = 20


def assign_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all users to each experiment's planned arms using a deterministic hash that other systems can reproduce."""
    warehouse = Warehouse(spark, data_dir)
    return enrolment.assign_arms(
        warehouse.table("app_users"), warehouse.table("experiments")
    )


def aa_test(
    spark: SparkSession,
    data_dir: str,
    splits: int = 1000,
    alpha: float = ALPHA,
    salt: str = "aa",
    target: str | None = None,
) -> DataFrame:
    """Validate the test method by running A/A tests of CTR (likes per view) on repeated random splits of real viewers.

    There is no treatment effect, so ``false_positive_rate`` should be close to ``alpha`` and the
    p-values uniformly distributed. Writes ``splits`` and ``p_value_histogram``.
    """
    warehouse = Warehouse(spark, data_dir, verify=True)
    output = OutputDirectory(spark, target, "aa_test")
    viewers = _compute_user_feed_totals(warehouse).filter(col("views") > 0)
    tests = output.write(
        "splits", run_aa_tests(viewers, safe_divide("likes", "views"), splits, salt)
    )
    output.write(
        "p_value_histogram",
        compute_histogram(tests, "p_value", P_VALUE_BINS, limits=(0, 1)),
    )
    return tests.select(
        "split_no",
        (col("n_a") + col("n_b")).alias("units"),
        *[f"{stat}_{group}" for stat in ("n", "mean", "var") for group in "ab"],
        "p_value",
        scalar(tests, avg(is_significant("p_value", alpha).cast("int"))).alias(
            "false_positive_rate"
        ),
    )


def ctr_power_curve(
    spark: SparkSession,
    data_dir: str,
    lifts: Sequence[float] = (0.0, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2),
    splits: int = 1000,
    alpha: float = ALPHA,
    salt: str = "power",
) -> DataFrame:
    """Simulate the power to detect each lift in CTR (likes per view), using 50/50 splits of real viewers.

    Complements :func:`aa_test`: a low false positive rate is not enough if the test is underpowered.
    """
    viewers = _compute_user_feed_totals(Warehouse(spark, data_dir)).filter(
        col("views") > 0
    )
    return simulate_power(
        run_aa_tests(viewers, safe_divide("likes", "views"), splits, salt), lifts, alpha
    )


def minimum_detectable_effect(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = 14,
    alpha: float = ALPHA,
    power: float = 0.8,
    target_lift: float = 0.05,
) -> DataFrame:
    """Estimate the minimum detectable effect of a test lasting ``days`` days, per operating system and metric.

    The baseline is the window of the same length before ``as_of``. The units are all users who signed up
    before that window, including inactive users.
    """
    warehouse = Warehouse(spark, data_dir)
    baseline_period = Period.days_before(as_of, days)
    user_revenue = (
        warehouse.distinct(
            "purchases", "user_id", "revenue", period=baseline_period, where=IS_PAID
        )
        .groupBy("user_id")
        .agg(F.sum("revenue").alias("revenue"), lit(1).alias("buyer"))
    )
    units = (
        warehouse.table("app_users")
        .filter(col("signed_up_at") < time_literal(baseline_period.start))
        .join(_compute_user_feed_totals(warehouse, baseline_period), "user_id", "left")
        .join(user_revenue, "user_id", "left")
    )
    metric_values = unpivot_metrics(
        units, ["os"], ["views", "likes", "revenue", "buyer"]
    )
    return compute_mde(
        metric_values,
        zero_if_null("value"),
        ["os", "metric"],
        alpha,
        power,
        target_lift,
    )


def messenger_contact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users who message each other, so that messenger experiments can use cluster randomization."""
    return find_contact_groups(Warehouse(spark, data_dir).table("message_actions"))


def _compute_user_feed_totals(
    warehouse: Warehouse, period: Period | None = None
) -> DataFrame:
    actions = warehouse.table("feed_actions", period).filter(HAS_USER)
    return count_distinct_ids(actions, ["user_id"], {"views": VIEWS, "likes": LIKES})
