"""Key metrics for experiments on all surfaces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_date

from tallyard.functions.metrics import DistinctCount
from tallyard.functions.time import day_of
from tallyard.operators.effects import Metric, build_ab_report, compute_unit_counts
from tallyard.operators.engagement import JOINT_LOG_COUNTS, union_logs
from tallyard.operators.multiplicity import adjust_p_values, is_significant
from tallyard.operators.reshape import union_all
from tallyard.plans.defaults import ALPHA
from tallyard.plans.experiments.study import BY_EXPERIMENT, Study, control_arm

KEY_OUTCOMES = ("views", "likes", "messages", "orders", "revenue")


def experiment_unit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of post-assignment metrics per experiment and member."""
    unit_metrics = _compute_key_outcomes(
        Study(spark, data_dir), active_days=DistinctCount("day")
    )
    return unit_metrics.select(
        "experiment",
        "user_id",
        "arm",
        "first_assigned_at",
        *KEY_OUTCOMES,
        "active_days"
    )


def experiment_scorecard(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA
) -> DataFrame:
    """Test all key metrics, controlling each experiment's false discovery rate at ``alpha``."""
    metrics = {name: Metric(name) for name in KEY_OUTCOMES}
    report = build_ab_report(
        _compute_key_outcomes(Study(spark, data_dir)),
        metrics,
        control_arm(),
        BY_EXPERIMENT,
    )
    return (
        adjust_p_values(report, {"p_adjusted": "bh"}, BY_EXPERIMENT)
        .withColumnsRenamed(
            {"value_control": "mean_control", "value_arm": "mean_arm", "statistic": "t"}
        )
        .withColumn("significant", is_significant("p_adjusted", alpha))
    )


def _compute_key_outcomes(study: Study, **extra_counts: DistinctCount) -> DataFrame:
    events = union_all(
        [
            union_logs(study.log("feed_actions"), study.log("message_actions")),
            study.orders(),
        ]
    )
    day = unix_date(day_of("ts")).alias("day")
    projected_events = events.select(
        "user_id", "ts", "row_id", "is_message", "action_type", day
    )
    order_totals = study.order_totals().select(
        "experiment", "user_id", "orders", "revenue"
    )
    return compute_unit_counts(
        study.members, projected_events, JOINT_LOG_COUNTS | extra_counts
    ).join(order_totals, ["experiment", "user_id"])
