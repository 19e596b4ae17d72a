"""Messenger experiments, cluster-randomized by contact group because users who message each other are not independent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from tallyard.functions.columns import first_matching_reason
from tallyard.functions.metrics import DistinctCount
from tallyard.functions.time import in_time_range
from tallyard.operators.effects import compute_unit_counts
from tallyard.operators.enrolment import UNIT_KEYS
from tallyard.operators.joins import enrich
from tallyard.operators.reshape import union_all
from tallyard.operators.significance import clustered_t_test
from tallyard.plans.experiments.study import (
    BY_EXPERIMENT,
    control_arm,
    get_running_period,
)
from tallyard.session import materialize
from tallyard.sources.sinks import OutputDirectory
from tallyard.sources.warehouse import Warehouse


def messenger_group_test(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compare messages per user between arms randomized by contact group, using clustered standard errors.

    Members have exactly one arm and one group, and were first assigned during the experiment. Groups whose members span
    multiple arms are excluded entirely (``torn_group``). Writes ``result``, and ``left_out`` with the number of excluded
    ``users`` and of their assigned ``groups`` per exclusion reason.
    """
    warehouse = Warehouse(spark, data_dir, verify=True)
    output = OutputDirectory(spark, target, "messenger_group_test")
    experiments = warehouse.table("group_experiments")
    assignments = warehouse.table("group_assignments")
    messages = warehouse.table(
        "message_actions", get_running_period(experiments)
    ).select("message_id", "user_id", "ts")
    enrolments = materialize(_build_enrolments(assignments, experiments))

    members = compute_unit_counts(
        enrolments.filter(col("reason").isNull()),
        messages,
        {"sent": DistinctCount("message_id")},
    )
    groups = materialize(
        members.groupBy("experiment", "control_arm", "group_id").agg(
            F.min("arm").alias("arm"),
            count("*").alias("users"),
            F.sum("sent").alias("sent"),
            when(F.min("arm") != F.max("arm"), "torn_group").alias("reason"),
        )
    )
    excluded = (
        assignments.select(*UNIT_KEYS, "group_id")
        .distinct()
        .join(enrolments.select(*UNIT_KEYS, "reason").dropna(), UNIT_KEYS)
    )
    reason_keys = ["experiment", "reason"]
    exclusion_counts = [
        excluded.groupBy(*reason_keys).agg(
            count_distinct("user_id"), count_distinct("group_id")
        ),
        groups.dropna(subset="reason")
        .groupBy(*reason_keys)
        .agg(F.sum("users"), count("*")),
    ]
    output.write(
        "left_out",
        union_all(
            counts.toDF(*reason_keys, "users", "groups") for counts in exclusion_counts
        ),
    )

    test_results = clustered_t_test(
        groups.filter(col("reason").isNull()),
        "sent",
        "users",
        control_arm(),
        BY_EXPERIMENT,
    )
    stat_cols = [
        f"{stat}_{suffix}"
        for stat in ("n", "groups", "mean")
        for suffix in ("control", "arm")
    ]
    return output.write(
        "result",
        test_results.select(
            "experiment", "arm", *stat_cols, "difference", "std_error", "t", "p_value"
        ),
    )


def _build_enrolments(assignments: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return one row per known experiment and assigned user, with the exclusion ``reason``, if any."""
    exclusion_rules = {
        "several_arms": F.min("arm") != F.max("arm"),
        "several_groups": F.min("group_id") != F.max("group_id"),
        "out_of_period": ~in_time_range(F.min("assigned_at"), "starts_at", "ends_at"),
    }
    enriched_assignments = enrich(
        assignments, experiments.drop("hypothesis"), ["experiment"], "inner"
    )
    return enriched_assignments.groupBy(
        *UNIT_KEYS, "starts_at", "ends_at", "control_arm"
    ).agg(
        first_matching_reason(exclusion_rules).alias("reason"),
        F.min("arm").alias("arm"),
        F.min("group_id").alias("group_id"),
        F.min("assigned_at").alias("first_assigned_at"),
    )
