"""Experiment effects: per-user metrics and the A/B test reports built on them.

``members`` is the output of :func:`tallyard.operators.enrolment.members`. ``units``, ``control`` and ``by``
have the same meaning as in :mod:`tallyard.operators.significance`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    ceil,
    col,
    count_if,
    covar_pop,
    lit,
    sqrt,
    var_pop,
    var_samp,
    when,
)

from tallyard.functions.columns import (
    ColumnOrName,
    as_column,
    alias_columns,
    build_struct,
    rows,
)
from tallyard.functions.hashing import hash_bucket
from tallyard.functions.metrics import DistinctCount
from tallyard.functions.numbers import (
    FLOAT_TOLERANCE,
    widen_to_decimal,
    to_money,
    zero_if_null,
    safe_divide,
    relative_change,
    sample_variance,
    has_multiple_values,
)
from tallyard.functions.time import DAY, MICROSECOND, day_of, interval, in_time_range
from tallyard.operators.counting import count_distinct_ids
from tallyard.operators.enrolment import UNIT_KEYS
from tallyard.operators.grids import fill_gaps
from tallyard.operators.joins import SALT_COLUMN, join_group_stats, enrich
from tallyard.operators.reshape import union_all
from tallyard.operators.significance import (
    aggregate_with_control,
    both_have_min_size,
    critical_z,
    is_control,
    mann_whitney,
    moments,
    pair_groups,
    t_test,
    with_t_test,
    with_z_test,
)
from tallyard.session import materialize


def get_exposed_events(members: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per event and ``experiment``, from the user's first assignment to the end of the experiment."""
    return _join_exposure_windows(members, events, "first_assigned_at").select(
        "experiment", *events.drop(SALT_COLUMN).columns
    )


def compute_unit_metrics(
    members: DataFrame, events: DataFrame, metrics: Mapping[str, Column]
) -> DataFrame:
    """Add ``metrics`` aggregated over each member's exposed events; members without events get zeros.

    Events are deduplicated on all columns, so include the log's id along with the columns the metrics need.
    """
    totals = (
        get_exposed_events(members, events)
        .distinct()
        .groupBy(*UNIT_KEYS)
        .agg(*alias_columns(metrics))
    )
    return members.join(totals, UNIT_KEYS, "left").withColumns(
        {name: zero_if_null(name) for name in metrics}
    )


def compute_unit_counts(
    members: DataFrame,
    events: DataFrame,
    counts: Mapping[str, DistinctCount],
    since: ColumnOrName = "first_assigned_at",
) -> DataFrame:
    """Like :func:`compute_unit_metrics`, but for distinct id counts, which need no separate deduplication.

    Set ``since`` to include earlier events. Both ``since`` and the count filters may reference the members' timestamps.
    """
    totals = _count_by_user(
        _join_exposure_windows(members, events, since), UNIT_KEYS, counts
    )
    return members.join(totals, UNIT_KEYS, "left").withColumns(
        {name: zero_if_null(name) for name in counts}
    )


def compute_daily_unit_counts(
    members: DataFrame, events: DataFrame, counts: Mapping[str, DistinctCount]
) -> DataFrame:
    """Return members with their counts for each ``exposure_day`` (whole days since first assignment) that has events."""
    exposure_day = call_function(
        "div", col("ts") - col("first_assigned_at"), interval(DAY)
    ).cast("int")
    exposed_events = _join_exposure_windows(
        members, events, "first_assigned_at"
    ).withColumn("exposure_day", exposure_day)
    return members.join(
        _count_by_user(exposed_events, [*UNIT_KEYS, "exposure_day"], counts), UNIT_KEYS
    )


def _count_by_user(
    events: DataFrame, by: Sequence[str], counts: Mapping[str, DistinctCount]
) -> DataFrame:
    """Count distinct ids per user. In a salted log each event has one salt, so only per-salt event counts are shuffled."""
    if SALT_COLUMN not in events.columns or any(
        count.column != "event_id" for count in counts.values()
    ):
        return count_distinct_ids(events, by, counts)
    return (
        count_distinct_ids(events, [*by, SALT_COLUMN], counts)
        .groupBy(*by)
        .agg(*alias_columns({name: F.sum(name) for name in counts}))
    )


def _join_exposure_windows(
    members: DataFrame, events: DataFrame, since: ColumnOrName
) -> DataFrame:
    exposures = members.select(*UNIT_KEYS, "first_assigned_at", "starts_at", "ends_at")
    return enrich(events, exposures, ["user_id"], "inner").filter(
        in_time_range("ts", since, "ends_at")
    )


def linearize_ratio(
    units: DataFrame,
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    control: str | Column,
    by: Sequence[str] = (),
    name: str = "linearized",
) -> DataFrame:
    """Linearize a ratio metric into the per-unit value ``numerator - control_ratio * denominator``.

    Its mean tracks the ratio of totals, and standard tests apply to it (Budylin et al., WSDM 2018). Also adds
    ``control_ratio``. ``units`` is read twice.
    """
    numerator_col = as_column(numerator)
    denominator_col = as_column(denominator)
    control_totals = (
        units.filter(is_control(control))
        .groupBy(*by)
        .agg(
            F.sum(numerator_col).alias("_top"), F.sum(denominator_col).alias("_bottom")
        )
    )
    # Divide last so that mathematically equal values give identical doubles and rounding adds no spurious variance.
    linearized = safe_divide(
        numerator_col * widen_to_decimal("_bottom")
        - widen_to_decimal("_top") * denominator_col,
        "_bottom",
    )
    new_columns = {"control_ratio": safe_divide("_top", "_bottom"), name: linearized}
    return (
        join_group_stats(units, control_totals, by)
        .withColumns(new_columns)
        .drop("_top", "_bottom")
    )


def smooth_ratio(
    units: DataFrame,
    numerator: str,
    denominator: str,
    strength: float,
    by: Sequence[str],
    name: str = "smoothed",
) -> DataFrame:
    """Add each unit's ratio, shrunk towards its group's ratio with ``strength`` as the denominator pseudocount.

    This reduces the noise from units with a small denominator. ``units`` is read twice.
    """
    group_ratios = units.groupBy(*by).agg(
        safe_divide(F.sum(numerator), F.sum(denominator)).alias("_overall")
    )
    smoothed = safe_divide(
        col(numerator) + strength * col("_overall"), col(denominator) + strength
    )
    return (
        join_group_stats(units, group_ratios, by)
        .withColumn(name, smoothed)
        .drop("_overall")
    )


@dataclass(frozen=True)
class Metric:
    """A metric in an A/B report: a per-unit value and the statistical test to apply to it.

    ``welch`` compares means, ``proportion`` the share of units whose value is true, and ``mann_whitney``
    ranks. ``linearized`` compares the ratio ``sum(value) / sum(per)``.
    """

    value: ColumnOrName
    test: Literal["welch", "proportion", "mann_whitney", "linearized"] = "welch"
    per: ColumnOrName | None = None

    def __post_init__(self) -> None:
        if self.test not in ("welch", "proportion", "mann_whitney", "linearized"):
            raise ValueError(f"unknown test {self.test!r}")
        if (self.test == "linearized") != (self.per is not None):
            raise ValueError("a metric has `per` exactly when its test is 'linearized'")


def build_ab_report(
    units: DataFrame,
    metrics: Mapping[str, Metric],
    control: str | Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compare every arm with control on every metric, where both have at least two units.

    Returns one row per arm and ``metric``, with the sample sizes, ``value_control``, ``value_arm``, ``lift``,
    ``statistic`` and ``p_value``. Rank tests report no values or lift. Input values must not be null. All
    comparisons of means share one pass over ``units``; other tests read it again.
    """
    structs_by_test: dict[str, list[Column]] = {}
    for index, (name, metric) in enumerate(metrics.items()):
        value = test_value = as_column(metric.value).cast("double")
        denominator, test = lit(1.0), metric.test
        if test == "linearized":
            units = linearize_ratio(
                units, metric.value, metric.per, control, by, f"_linearized_{index}"
            )
            test_value = col(f"_linearized_{index}")
            denominator = as_column(metric.per).cast("double")
            test = "welch"
        structs_by_test.setdefault(test, []).append(
            build_struct(
                metric=lit(name), value=value, per=denominator, tested=test_value
            )
        )

    compare_funcs = {
        "welch": _compare_means,
        "proportion": _compare_proportions,
        "mann_whitney": _compare_ranks,
    }
    results = []
    for test, structs in structs_by_test.items():
        long = units.select(
            *by, "arm", lit(control).alias("control_arm"), rows(*structs)
        )
        results.append(compare_funcs[test](long, col("control_arm"), [*by, "metric"]))
    report = union_all(results).filter(both_have_min_size(2))
    return report.select(
        *by,
        "arm",
        "metric",
        "n_control",
        "n_arm",
        "value_control",
        "value_arm",
        relative_change("value_arm", "value_control").alias("lift"),
        "statistic",
        "p_value",
    )


def _compare_means(long: DataFrame, control: Column, by: Sequence[str]) -> DataFrame:
    agg_exprs = {
        **moments("tested"),
        "n": F.count("*"),
        "value": safe_divide(F.sum("value"), F.sum("per")),
    }
    return with_t_test(
        aggregate_with_control(long, agg_exprs, control, by)
    ).withColumnRenamed("t", "statistic")


def _compare_proportions(
    long: DataFrame, control: Column, by: Sequence[str]
) -> DataFrame:
    arm_stats = aggregate_with_control(
        long, {"n": F.count("*"), "hits": count_if(col("tested") != 0)}, control, by
    )
    return with_z_test(arm_stats).withColumnsRenamed(
        {"z": "statistic", "rate_control": "value_control", "rate_arm": "value_arm"}
    )


def _compare_ranks(long: DataFrame, control: Column, by: Sequence[str]) -> DataFrame:
    null_value = lit(None).cast("double")
    return mann_whitney(long, "tested", control, by).withColumns(
        {
            "statistic": when(col("z").isNotNull(), col("u")),
            "value_control": null_value,
            "value_arm": null_value,
        }
    )


def bucket_test(
    units: DataFrame,
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    control: str | Column,
    by: Sequence[str] = (),
    buckets: int = 50,
    salt: str = "bucket",
) -> DataFrame:
    """Hash users into buckets and run Welch's t-test on the per-bucket ratios, which are approximately normal."""
    bucket = hash_bucket(lit(salt), "user_id") % buckets
    ratios = units.groupBy(
        *by, "arm", lit(control).alias("control_arm"), bucket.alias("bucket")
    ).agg(safe_divide(F.sum(numerator), F.sum(denominator)).alias("ratio"))
    return t_test(ratios, "ratio", col("control_arm"), by)


def covariate_adjusted_test(
    units: DataFrame,
    outcome: str,
    covariate: str,
    control: str | Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Run Welch's t-test on ``outcome - theta * covariate``, also reporting the raw difference and its standard error.

    ``theta`` is the regression slope of the outcome on a pre-experiment covariate, pooled over all arms. This
    reduces variance without biasing the effect (CUPED; Deng et al., WSDM 2013). ``units`` is read twice.
    """
    slope = when(
        has_multiple_values(covariate),
        safe_divide(covar_pop(outcome, covariate), var_pop(covariate)),
    ).otherwise(0.0)
    adjustment = col("theta") * col(covariate)
    adjusted = col(outcome) - adjustment
    # If the covariate fully explains the outcome, any remaining variance is floating-point error.
    is_constant = F.max(adjusted) - F.min(adjusted) <= FLOAT_TOLERANCE * F.max(
        F.abs(adjustment)
    )
    agg_exprs = {
        **moments(adjusted),
        "var": when(is_constant, 0.0).otherwise(var_samp(adjusted)),
        "raw_mean": avg(outcome),
        "raw_part": sample_variance(outcome) / F.count(outcome),
    }
    with_theta = join_group_stats(
        units, units.groupBy(*by).agg(slope.alias("theta")), by
    )
    arm_stats = aggregate_with_control(
        with_theta, agg_exprs, control, [*by, "theta"]
    ).filter(both_have_min_size(2))
    return with_t_test(arm_stats).select(
        *by,
        "arm",
        "n_control",
        "n_arm",
        "theta",
        (col("raw_mean_arm") - col("raw_mean_control")).alias("raw_difference"),
        sqrt(col("raw_part_arm") + col("raw_part_control")).alias("raw_error"),
        col("difference").alias("adjusted_difference"),
        col("std_error").alias("adjusted_error"),
        "p_value",
    )


def aggregate_activity_by_arm(
    members: DataFrame, exposed_events: DataFrame, event_type_col: str
) -> DataFrame:
    """Aggregate activity per experiment, arm and event type seen in any arm.

    Returns the number of members (``n``), members with that event type (``hits``) and ``events``, and the ``mean``
    and ``var`` of events per member. Members with zero events are included without generating rows for them.
    ``exposed_events`` is the output of :func:`get_exposed_events`; duplicate rows count once.
    """
    per_user = exposed_events.distinct().groupBy(*UNIT_KEYS, event_type_col).count()
    arm_totals = (
        per_user.join(members.select(*UNIT_KEYS, "arm"), UNIT_KEYS)
        .groupBy("experiment", "arm", event_type_col)
        .agg(
            F.count("*").alias("hits"),
            F.sum("count").alias("events"),
            F.sum(widen_to_decimal("count") * col("count")).alias("squares"),
        )
    )
    arm_totals = materialize(arm_totals)
    arm_sizes = members.groupBy("experiment", "arm").agg(F.count("*").alias("n"))
    grid = arm_sizes.join(
        arm_totals.select("experiment", event_type_col).distinct(), "experiment"
    )
    n = widen_to_decimal("n")
    total = widen_to_decimal("events")
    return (
        grid.join(arm_totals, ["experiment", "arm", event_type_col], "left")
        .withColumns(
            {name: zero_if_null(name) for name in ("hits", "events", "squares")}
        )
        .withColumns(
            {
                "mean": safe_divide(total, n),
                "var": safe_divide(n * col("squares") - total * total, n * (n - 1)),
            }
        )
        .drop("squares")
    )


def compare_arm_activity(activity: DataFrame, event_type_col: str) -> DataFrame:
    """Compare all pairs of arms from :func:`aggregate_activity_by_arm`, including pairs of control groups.

    The ``measure`` is either the ``share`` of members with that event type, or the events ``per_user``.
    """
    pairs = pair_groups(activity, "arm", ["experiment", event_type_col])
    is_testable = both_have_min_size(2, "a", "b")

    def select_measure(
        name: str, test_results: DataFrame, value_prefix: str, statistic: str
    ) -> DataFrame:
        return test_results.select(
            "experiment",
            "arm_a",
            "arm_b",
            event_type_col,
            lit(name).alias("measure"),
            "n_a",
            "n_b",
            col(f"{value_prefix}_a").alias("value_a"),
            col(f"{value_prefix}_b").alias("value_b"),
            when(is_testable, col(statistic)).alias("statistic"),
            when(is_testable, col("p_value")).alias("p_value"),
        )

    shares = select_measure("share", with_z_test(pairs, "a", "b"), "rate", "z")
    return shares.unionByName(
        select_measure("per_user", with_t_test(pairs, "a", "b"), "mean", "t")
    )


def compute_running_totals(members: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute cumulative ``users``, ``buyers``, ``orders`` and ``revenue`` per arm and day of each experiment."""
    buyer_days = (
        get_exposed_events(members, orders)
        .distinct()
        .groupBy(*UNIT_KEYS, day_of("ts").alias("event_date"))
        .agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    first_order_date = F.min("event_date").over(Window.partitionBy(*UNIT_KEYS))
    purchases = buyer_days.withColumn(
        "buyers", (col("event_date") == first_order_date).cast("int")
    )
    enrolments = members.withColumns(
        {"event_date": day_of("first_assigned_at"), "users": lit(1)}
    )

    arm_keys = ["experiment", "arm", "control_arm", "starts_at", "ends_at"]
    metric_columns = ["users", "buyers", "orders", "revenue"]
    daily = (
        union_all([enrolments, purchases.join(members, UNIT_KEYS)])
        .groupBy(*arm_keys, "event_date")
        .agg(
            *alias_columns({name: zero_if_null(F.sum(name)) for name in metric_columns})
        )
    )
    last_day = day_of(col("ends_at") - interval(MICROSECOND))
    cumulative_window = Window.partitionBy(*arm_keys).orderBy("event_date")
    return fill_gaps(
        daily, arm_keys, "event_date", interval(DAY), day_of("starts_at"), last_day
    ).withColumns(
        {name: F.sum(name).over(cumulative_window) for name in metric_columns}
    )


def compute_cumulative_metrics(members: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute cumulative users, buyers, orders, revenue and lift over control, per arm and day of each experiment.

    The results are descriptive only: peeking at a fixed-horizon p-value every day would inflate false positives.
    """
    rates = {
        "conversion": safe_divide("buyers", "users"),
        "revenue_per_user": safe_divide("revenue", "users"),
    }

    def compute_lift(rate_name: str) -> Column:
        control_rate = when(is_control(col("control_arm")), rates[rate_name])
        return relative_change(
            rates[rate_name],
            F.max(control_rate).over(Window.partitionBy("experiment", "event_date")),
        )

    return compute_running_totals(members, orders).select(
        "experiment",
        "arm",
        "event_date",
        "users",
        "buyers",
        "orders",
        to_money("revenue").alias("revenue"),
        *alias_columns(rates),
        safe_divide("revenue", "orders").alias("order_value"),
        compute_lift("conversion").alias("conversion_lift"),
        compute_lift("revenue_per_user").alias("revenue_lift"),
    )


def compute_mde(
    units: DataFrame,
    value: ColumnOrName,
    by: Sequence[str] = (),
    alpha: float = 0.05,
    power: float = 0.8,
    target_lift: float = 0.05,
) -> DataFrame:
    """Estimate from historical values the minimum detectable effect (``mde``) for an even split of these units,
    and the ``users_per_arm`` needed to detect ``target_lift``.
    """
    scaled_sd = critical_z(alpha, power) * sqrt("var")
    mde = scaled_sd * sqrt(safe_divide(lit(4), "n"))
    return (
        units.groupBy(*by)
        .agg(*alias_columns(moments(value)))
        .select(
            *by,
            col("n").alias("users"),
            "mean",
            sqrt("var").alias("sd"),
            mde.alias("mde"),
            safe_divide(mde, "mean").alias("relative_mde"),
            ceil(2 * F.pow(safe_divide(scaled_sd, target_lift * col("mean")), 2)).alias(
                "users_per_arm"
            ),
        )
    )
