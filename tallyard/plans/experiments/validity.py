"""Experiment validity checks. Review these before interpreting any results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from tallyard.functions.time import Period
from tallyard.operators import enrolment
from tallyard.operators.reshape import union_all
from tallyard.plans.defaults import ALPHA
from tallyard.plans.experiments.study import Study
from tallyard.session import materialize

VALIDITY_FLAGS = ("several_arms", "unplanned_arm", "out_of_period", "in_other")


def experiment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every enrolled user whose assignment threatens an experiment's validity.

    ``inactive`` users never used the experiment's surface after assignment. They dilute an effect without
    biasing it, so they stay valid.
    """
    study = Study(spark, data_dir)
    flagged_enrolments = materialize(enrolment.with_overlap_flag(study.enrolments))
    enrolments = flagged_enrolments.withColumn("in_feed", col("surface") == "feed")
    # For users enrolled too early, activity counts from their assignment rather than from the experiment's start.
    (min_assigned_at,) = flagged_enrolments.agg(F.min("first_assigned_at")).first()
    activity_period = Period(
        min(min_assigned_at or study.period.end, study.period.end), study.period.end
    )
    events = union_all(
        study.warehouse.table(name, activity_period).select(
            "user_id", "ts", lit(name == "feed_actions").alias("in_feed")
        )
        for name in ("feed_actions", "shop_events")
    )
    return enrolment.with_inactivity_flag(
        enrolments, events, on=["user_id", "in_feed"]
    ).select(
        "experiment",
        "user_id",
        "arm",
        "first_assigned_at",
        *VALIDITY_FLAGS,
        "inactive",
        (~greatest(*VALIDITY_FLAGS)).alias("is_valid"),
    )


def sample_ratio_check(
    spark: SparkSession, data_dir: str, alpha: float = 0.001
) -> DataFrame:
    """Test each experiment for sample ratio mismatch against its planned split. A mismatch indicates missing users."""
    study = Study(spark, data_dir)
    return enrolment.check_sample_ratio(
        enrolment.members(study.enrolments), study.experiments, alpha
    )


def covariate_balance_check(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = ("gender", "country", "os", "traffic_source"),
    alpha: float = ALPHA,
) -> DataFrame:
    """Test whether user attributes are balanced across each experiment's arms."""
    study = Study(spark, data_dir)
    users = study.warehouse.table("app_users")
    return enrolment.check_covariate_balance(
        enrolment.members(study.enrolments), users, dimensions, alpha
    )
