"""Feed experiments: treatment effects on CTR (likes per view).

CTR is a ratio metric, and views from the same user are not independent. Each job handles this
with a different method, so their results can be cross-checked.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallyard.functions.metrics import IS_LIKE, LIKES, VIEWS, DistinctCount
from tallyard.functions.numbers import zero_if_null, safe_divide, relative_change
from tallyard.functions.time import DAY, interval
from tallyard.operators import effects
from tallyard.operators.effects import Metric
from tallyard.operators.enrolment import UNIT_KEYS, exclusion_reason
from tallyard.operators.multiplicity import adjust_p_values, is_significant
from tallyard.operators.resampling import bootstrap
from tallyard.operators.reshape import unpivot_segments
from tallyard.operators.significance import check_assumptions, t_test
from tallyard.plans.defaults import ALPHA
from tallyard.plans.experiments.study import BY_EXPERIMENT, Study, control_arm
from tallyard.session import materialize
from tallyard.sources.sinks import OutputDirectory


def feed_ctr_ab_test(
    spark: SparkSession,
    data_dir: str,
    experiments: Sequence[str] | None = None,
    alpha: float = ALPHA,
    target: str | None = None,
) -> DataFrame:
    """Evaluate the effect of feed experiments on CTR using three tests with Holm correction.

    Welch's t-test and the Mann-Whitney test compare per-user CTR; the linearized test compares each
    arm's overall CTR. Covers all feed experiments unless ``experiments`` is given. Writes ``result``, and
    ``left_out`` with counts of assigned users excluded from the analysis, by reason.
    """
    experiment_filter = (
        col("surface") == "feed"
        if experiments is None
        else col("experiment").isin(list(experiments))
    )
    study = Study(spark, data_dir, experiment_filter, verify=True)
    output = OutputDirectory(spark, target, "feed_ctr_ab_test")
    viewers = materialize(study.viewers())

    assigned = study.enrolments.join(
        viewers.select(*UNIT_KEYS, "views"), UNIT_KEYS, "left"
    )
    reasons = assigned.withColumn("no_view", zero_if_null("views") == 0).select(
        "experiment", exclusion_reason("no_view")
    )
    output.write(
        "left_out",
        reasons.dropna().groupBy("experiment", "reason").agg(count("*").alias("users")),
    )

    metrics = {
        "welch": Metric("ctr"),
        "mann_whitney": Metric("ctr", "mann_whitney"),
        "linearized": Metric("likes", "linearized", per="views"),
    }
    unadjusted = effects.build_ab_report(viewers, metrics, control_arm(), BY_EXPERIMENT)
    report = adjust_p_values(unadjusted, {"p_holm": "holm"}, BY_EXPERIMENT)
    arm_window = Window.partitionBy("experiment", "arm")
    is_linearized = col("metric") == "linearized"
    result = report.select(
        "experiment",
        "arm",
        col("metric").alias("test"),
        "n_control",
        "n_arm",
        F.max(when(is_linearized, col("value_control")))
        .over(arm_window)
        .alias("ctr_control"),
        F.max(when(is_linearized, col("value_arm"))).over(arm_window).alias("ctr_arm"),
        "statistic",
        "p_value",
        "p_holm",
        is_significant("p_holm", alpha).alias("significant"),
    )
    return output.write("result", result)


def linearized_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's linearized likes: ``likes - control_ctr * views``."""
    units = materialize(Study.of_surface(spark, data_dir, "feed").feed_totals())
    return effects.linearize_ratio(
        units, "likes", "views", control_arm(), BY_EXPERIMENT
    ).select(
        "experiment",
        "user_id",
        "arm",
        "views",
        "likes",
        col("control_ratio").alias("control_ctr"),
        "linearized",
    )


def bootstrap_ctr_interval(
    spark: SparkSession, data_dir: str, replicates: int = 1000, confidence: float = 0.95
) -> DataFrame:
    """Bootstrap a confidence interval for each arm's CTR difference from control, resampling at the user level."""
    viewers = Study.of_surface(spark, data_dir, "feed").viewers()
    return bootstrap(
        viewers, "likes", "views", control_arm(), BY_EXPERIMENT, replicates, confidence
    )


def bucketed_ctr_test(
    spark: SparkSession, data_dir: str, buckets: int = 50
) -> DataFrame:
    """Hash each arm's members into buckets and run a t-test on bucket-level CTR."""
    units = Study.of_surface(spark, data_dir, "feed").feed_totals()
    return effects.bucket_test(
        units, "likes", "views", control_arm(), BY_EXPERIMENT, buckets
    ).select(
        "experiment",
        "arm",
        col("n_control").alias("buckets_control"),
        col("n_arm").alias("buckets_arm"),
        "mean_control",
        "mean_arm",
        "t",
        "df",
        "p_value",
    )


def smoothed_ctr_test(
    spark: SparkSession, data_dir: str, prior_views: float = 5.0
) -> DataFrame:
    """Run Welch's t-test on per-user CTR shrunk towards the experiment's overall CTR.

    Raw CTR is unreliable for users with few views. All arms share one prior: a per-arm prior would shift all
    of an arm's viewers together and inflate the false positive rate.
    """
    viewers = materialize(Study.of_surface(spark, data_dir, "feed").viewers())
    smoothed = effects.smooth_ratio(
        viewers, "likes", "views", prior_views, BY_EXPERIMENT
    )
    return t_test(smoothed, "smoothed", control_arm(), BY_EXPERIMENT).select(
        "experiment",
        "arm",
        "n_control",
        "n_arm",
        "mean_control",
        "mean_arm",
        "t",
        "df",
        "p_value",
    )


def experiment_segment_effects(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = ("os", "country", "traffic_source"),
) -> DataFrame:
    """Test per-user CTR within each user segment, controlling the false discovery rate."""
    study = Study.of_surface(spark, data_dir, "feed")
    enriched_viewers = study.viewers().join(
        study.warehouse.table("app_users"), "user_id", "left"
    )
    segments = unpivot_segments(
        enriched_viewers, ["experiment", "arm", "control_arm", "ctr"], dimensions
    )
    tests = t_test(
        segments, "ctr", control_arm(), ["experiment", "dimension", "segment"]
    ).select(
        "experiment",
        "arm",
        "dimension",
        "segment",
        "n_control",
        "n_arm",
        "mean_control",
        "mean_arm",
        "t",
        "p_value",
    )
    return adjust_p_values(tests, {"p_adjusted": "bh"}, BY_EXPERIMENT)


def experiment_effect_by_exposure_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test per-user CTR for each day since assignment, to detect novelty effects."""
    study = Study.of_surface(spark, data_dir, "feed")
    actions = study.by_user("feed_actions", "event_id", "user_id", "ts", "action_type")
    daily_counts = effects.compute_daily_unit_counts(
        study.members, actions, {"views": VIEWS, "likes": LIKES}
    )
    tests = t_test(
        daily_counts,
        safe_divide("likes", "views"),
        control_arm(),
        ["experiment", "exposure_day"],
    )
    stat_cols = [
        "n_control",
        "n_arm",
        "mean_control",
        "mean_arm",
        "difference",
        "std_error",
    ]
    lift = relative_change("mean_arm", "mean_control").alias("lift")
    return tests.select(
        "experiment", "arm", "exposure_day", *stat_cols, lift, "p_value"
    )


def assumption_checks(
    spark: SparkSession, data_dir: str, metric: str = "views"
) -> DataFrame:
    """Check ``views`` or ``likes`` per member for normality and equal variance, before choosing a test."""
    units = Study.of_surface(spark, data_dir, "feed").feed_totals()
    return check_assumptions(
        materialize(units.select("experiment", "arm", metric)), metric, BY_EXPERIMENT
    )


def pre_period_adjusted_test(
    spark: SparkSession, data_dir: str, pre_period_days: int = 7
) -> DataFrame:
    """Compare likes per member, using pre-experiment likes as a covariate to reduce variance (CUPED)."""
    study = Study.of_surface(spark, data_dir, "feed")
    lookback = pre_period_days * DAY
    period = study.period.with_history(lookback)
    actions = study.warehouse.by_user(
        "feed_actions", "event_id", "user_id", "ts", "action_type", period=period
    )
    counts = {
        "likes": DistinctCount("event_id", "ts >= first_assigned_at"),
        "earlier_likes": DistinctCount("event_id", "ts < starts_at"),
    }
    pre_period_start = col("starts_at") - interval(lookback)
    units = effects.compute_unit_counts(
        study.members,
        actions.filter(IS_LIKE).drop("action_type"),
        counts,
        pre_period_start,
    )
    return effects.covariate_adjusted_test(
        materialize(units), "likes", "earlier_likes", control_arm(), BY_EXPERIMENT
    )
