"""Conversion and revenue analysis for shop experiments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyard.models.odds import estimate_odds_ratios
from tallyard.operators import effects
from tallyard.operators.effects import Metric
from tallyard.operators.enrolment import UNIT_KEYS, exclusion_reason
from tallyard.operators.joins import enrich
from tallyard.operators.multiplicity import adjust_p_values
from tallyard.operators.prepare import trim_outliers
from tallyard.operators.quantiles import compute_quantiles
from tallyard.operators.reshape import union_all
from tallyard.operators.sequential import sequential_log_rank
from tallyard.operators.significance import mann_whitney, proportion_test
from tallyard.plans.defaults import ALPHA
from tallyard.plans.experiments.study import BY_EXPERIMENT, Study, control_arm
from tallyard.session import materialize
from tallyard.sources.sinks import OutputDirectory


def shop_ab_test(
    spark: SparkSession,
    data_dir: str,
    experiment: str = "shop_layout",
    outlier_percentile: float = 0.99,
    target: str | None = None,
) -> DataFrame:
    """Evaluate a shop A/B test on buyer conversion, revenue per user and order value, with Holm's correction.

    Buyers above ``outlier_percentile`` of revenue pooled across arms are dropped, since a few high spenders
    could skew the result by chance. Writes ``result``, and ``left_out`` with the misassigned users and outliers.
    """
    study = Study.of_experiment(spark, data_dir, experiment)
    output = OutputDirectory(spark, target, "shop_ab_test")
    unit_metrics = materialize(study.order_totals())
    is_buyer = col("orders") > 0
    (outlier_threshold,) = compute_quantiles(
        unit_metrics.filter(is_buyer), "revenue", {"ceiling": outlier_percentile}
    ).first()
    is_outlier = is_buyer & (col("revenue").cast("double") > lit(outlier_threshold))

    misassigned = study.enrolments.select("user_id", exclusion_reason()).dropna()
    outliers = unit_metrics.filter(is_outlier).select(
        "user_id", lit("outlier").alias("reason"), "revenue"
    )
    output.write("left_out", union_all([misassigned, outliers]))

    metrics = {
        "conversion": Metric(is_buyer, "proportion"),
        "revenue_per_user": Metric("revenue"),
        "order_value": Metric("revenue", "linearized", per="orders"),
    }
    report = effects.build_ab_report(
        unit_metrics.filter(~is_outlier), metrics, control_arm(), BY_EXPERIMENT
    )
    return output.write(
        "result",
        adjust_p_values(report, {"p_holm": "holm"}, BY_EXPERIMENT).drop("experiment"),
    )


def conversion_proportion_test(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA
) -> DataFrame:
    """Compute the difference in conversion rate, with a two-proportion z-test and confidence interval."""
    unit_metrics = Study.of_surface(spark, data_dir, "shop").order_totals()
    test_results = proportion_test(
        unit_metrics, col("orders") > 0, control_arm(), BY_EXPERIMENT, alpha
    )
    return test_results.drop("hits_control", "hits_arm")


def mann_whitney_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue per user and order values with the Mann-Whitney U test, which is robust to heavy tails."""
    study = Study.of_surface(spark, data_dir, "shop")
    exposed_orders = effects.get_exposed_events(
        study.members, study.orders()
    ).distinct()
    orders = enrich(exposed_orders, study.members, UNIT_KEYS, "inner")
    observations = union_all(
        df.select(
            "experiment", "arm", "control_arm", lit(metric).alias("metric"), "revenue"
        )
        for metric, df in {
            "revenue_per_user": study.order_totals(),
            "order_value": orders,
        }.items()
    )
    return mann_whitney(
        materialize(observations), "revenue", control_arm(), ["experiment", "metric"]
    ).select(
        "experiment",
        "arm",
        "metric",
        "n_control",
        "n_arm",
        "u",
        "superiority",
        "z",
        "p_value",
    )


def trim_revenue_outliers(
    spark: SparkSession, data_dir: str, lower: float = 0.01, upper: float = 0.99
) -> DataFrame:
    """Return each experiment's buyers with revenue between the ``lower`` and ``upper`` percentiles.

    Percentiles are pooled across arms, because per-arm bounds would remove part of the treatment effect.
    """
    unit_metrics = Study.of_surface(spark, data_dir, "shop").order_totals()
    buyers = materialize(
        unit_metrics.filter(col("orders") > 0).select(
            "experiment", "user_id", "arm", "orders", "revenue"
        )
    )
    return trim_outliers(buyers, "revenue", lower, upper, BY_EXPERIMENT)


def cumulative_experiment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's cumulative conversion, revenue and lift by day."""
    study = Study.of_surface(spark, data_dir, "shop")
    return effects.compute_cumulative_metrics(study.members, study.orders())


def sequential_experiment_monitor(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA, effect_scale: float = 0.2
) -> DataFrame:
    """Run a daily sequential log-rank test on each arm's time to first purchase, with always-valid p-values."""
    study = Study.of_surface(spark, data_dir, "shop")
    running_totals = effects.compute_running_totals(study.members, study.orders())
    return sequential_log_rank(
        running_totals, control_arm(), BY_EXPERIMENT, alpha, effect_scale
    )


def adjusted_conversion_odds(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate each experiment's conversion odds ratio, controlling for traffic source and operating system.

    Writes ``coefficients``, and ``fits`` with the convergence status of each experiment's model.
    """
    study = Study.of_surface(spark, data_dir, "shop")
    output = OutputDirectory(spark, target, "adjusted_conversion_odds")
    unit_metrics = study.order_totals().join(
        study.warehouse.table("app_users"), "user_id", "left"
    )
    indicators = {
        "treated": col("arm") != control_arm(),
        "ads": col("traffic_source") == "ads",
        "ios": col("os") == "ios",
    }
    coefficients = output.write(
        "coefficients",
        estimate_odds_ratios(
            unit_metrics, col("orders") > 0, indicators, BY_EXPERIMENT
        ),
    )
    output.write(
        "fits",
        coefficients.filter(col("term") == "intercept").select(
            "experiment", "users", "converged"
        ),
    )
    return coefficients.drop("converged")
