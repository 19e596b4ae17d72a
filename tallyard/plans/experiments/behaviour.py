"""Experiments evaluated on shop clickstream events."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when

from tallyard.functions.numbers import zero_if_null
from tallyard.functions.time import DAY, in_time_range
from tallyard.operators import effects, enrolment
from tallyard.operators.funnels import compute_funnel_progress
from tallyard.operators.joins import enrich, scalar
from tallyard.operators.multiplicity import adjust_p_values, is_significant
from tallyard.operators.prepare import filter_and_count_rejects
from tallyard.operators.reshape import unpivot
from tallyard.operators.significance import proportion_test
from tallyard.plans.defaults import ALPHA
from tallyard.plans.experiments.study import BY_EXPERIMENT, Study, control_arm
from tallyard.session import materialize
from tallyard.sources.sinks import OutputDirectory


def payment_funnel_ab_test(
    spark: SparkSession,
    data_dir: str,
    experiment: str = "payment_funnel",
    steps: Sequence[str] = ("product_page", "cart", "payment"),
    time_limit: timedelta = DAY,
    target: str | None = None,
) -> DataFrame:
    """Validate a funnel experiment, then compare arms on conversion to each step, as a share of all members.

    Users also enrolled in an overlapping experiment are excluded, since the two treatments would be
    confounded. Writes ``excluded_users`` with exclusion reasons, ``split_check`` with the sample ratio mismatch
    check, ``inactive_members`` (who remain in the analysis) and ``result``.
    """
    study = Study.of_experiment(spark, data_dir, experiment)
    output = OutputDirectory(spark, target, "payment_funnel_ab_test")
    all_enrolments = enrolment.enrolments(
        study.warehouse.table("assignments"), study.warehouse.table("experiments")
    )
    enrolled = materialize(
        enrolment.with_overlap_flag(all_enrolments).filter(
            col("experiment") == experiment
        )
    )
    flags = ["several_arms", "out_of_period", "in_other"]
    reasons = enrolled.select("user_id", enrolment.exclusion_reason("in_other"), *flags)
    excluded = output.write("excluded_users", reasons.dropna(subset="reason"))
    members = enrolment.members(enrolled.filter(~col("in_other")))
    output.write(
        "split_check", enrolment.check_sample_ratio(members, study.experiments)
    )

    shop_events = study.by_user("shop_events", "user_id", "event_name", "ts")
    # Non-funnel events only mark a user as active, so null their columns to deduplicate them to one row per user.
    funnel_cols = [
        when(col("event_name").isin(list(steps)), col(name)).alias(name)
        for name in ("event_name", "ts")
    ]
    events = materialize(
        effects.get_exposed_events(members, shop_events)
        .select("user_id", *funnel_cols)
        .distinct()
    )
    inactive = members.join(events.select("user_id").distinct(), "user_id", "anti")
    output.write("inactive_members", inactive.select("user_id", "arm"))

    units = members.join(
        compute_funnel_progress(events, steps, time_limit), "user_id", "left"
    ).withColumn("step", explode(sequence(lit(1), lit(len(steps)))))
    tests = proportion_test(
        units, col("ordered") >= col("step"), control_arm(), ["experiment", "step"]
    )
    result = adjust_p_values(tests, {"p_holm": "holm"}, BY_EXPERIMENT).select(
        "arm",
        "step",
        "n_control",
        "n_arm",
        col("hits_control").alias("reached_control"),
        col("hits_arm").alias("reached_arm"),
        "difference",
        "z",
        "p_value",
        "p_holm",
        scalar(excluded, F.count("*")).alias("excluded_users"),
    )
    return output.write("result", result)


def font_change_test(
    spark: SparkSession,
    data_dir: str,
    experiment: str = "font",
    alpha: float = ALPHA,
    target: str | None = None,
) -> DataFrame:
    """Test whether a visual change affected activity for any event type, with Holm correction.

    Arms are compared pairwise. A difference between two control arms suggests an assignment problem, not a treatment
    effect. Writes ``result``, and ``left_out`` with counts of excluded users and events by reason.
    """
    study = Study.of_experiment(spark, data_dir, experiment)
    output = OutputDirectory(spark, target, "font_change_test")
    # Client retries get a new event_id, so deduplicate on user, event name and timestamp instead.
    dedup_keys = ["user_id", "event_name", "ts"]
    exclusion_rules = {
        "no_user": col("user_id").isNull(),
        "not_a_member": col("first_assigned_at").isNull(),
        "before_assignment": ~in_time_range("ts", "first_assigned_at", "ends_at"),
        "no_event_name": col("event_name").isNull(),
    }
    enriched_events = enrich(
        study.by_user("shop_events", *dedup_keys), study.members, ["user_id"]
    )
    exposed_events, reject_counts = filter_and_count_rejects(
        enriched_events, exclusion_rules, "experiment", *dedup_keys
    )
    activity = materialize(
        effects.aggregate_activity_by_arm(study.members, exposed_events, "event_name")
    )
    output.write(
        "left_out", _count_exclusions(study, reject_counts, exposed_events, activity)
    )
    tests = adjust_p_values(
        effects.compare_arm_activity(activity, "event_name"),
        {"p_holm": "holm"},
        BY_EXPERIMENT,
    )
    return output.write(
        "result",
        tests.drop("experiment").withColumn(
            "significant", is_significant("p_holm", alpha)
        ),
    )


def _count_exclusions(
    study: Study,
    reject_counts: Mapping[str, int],
    exposed_events: DataFrame,
    activity: DataFrame,
) -> DataFrame:
    """Count a single experiment's exclusions by ``unit`` (``users`` or ``events``) and reason."""
    user_exclusions = (
        study.enrolments.groupBy(
            lit("users").alias("unit"), enrolment.exclusion_reason()
        )
        .count()
        .dropna()
    )
    # The full-table count is cheap because it reads no Parquet column data.
    exposed_count = scalar(exposed_events, F.count("*"))
    total_count = scalar(study.warehouse.table("shop_events"), F.count("*"))
    count_exprs = {reason: lit(count) for reason, count in reject_counts.items()}
    count_exprs |= {
        "repeat": exposed_count - col("counted"),
        "outside_period": total_count - exposed_count - sum(reject_counts.values()),
    }
    activity_total = activity.agg(
        lit("events").alias("unit"), zero_if_null(F.sum("events")).alias("counted")
    )
    return user_exclusions.unionByName(
        unpivot(activity_total, ["unit"], count_exprs, "reason", "count").filter(
            "count > 0"
        )
    )
