"""Experiment assignment, enrolment and randomization checks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    get,
    inline,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
)

from tallyard.functions.columns import first_matching_reason, build_struct
from tallyard.functions.hashing import NUM_HASH_BUCKETS, hash_bucket
from tallyard.functions.numbers import zero_if_null, safe_divide
from tallyard.functions.tails import chi_square_p_value
from tallyard.functions.time import day_of, in_time_range
from tallyard.operators.joins import enrich, scalar
from tallyard.operators.multiplicity import is_significant
from tallyard.operators.reshape import unpivot_segments, union_all
from tallyard.operators.significance import chi_square
from tallyard.session import materialize

UNIT_KEYS = ["experiment", "user_id"]
MEMBER_COLUMNS = (
    *UNIT_KEYS,
    "arm",
    "first_assigned_at",
    "starts_at",
    "ends_at",
    "control_arm",
)

_PLANS_PER_BATCH = 1000


def assign_arms(
    units: DataFrame,
    plans: DataFrame | Mapping[str, Sequence[tuple[str, int]]],
    unit_col: str = "user_id",
) -> DataFrame:
    """Assign every unit to one arm of each experiment.

    ``plans`` is a table or mapping of each ``experiment`` to its ``planned_arms`` with integer weights. Valid arms
    divide the hash bucket range in the listed order. A unit's bucket (``ticket``) depends only on the experiment name
    and the unit id. Plans are joined to units in batches of bounded size, so any number of plans is supported.
    """
    if isinstance(plans, Mapping):
        plans = _create_plans_df(units.sparkSession, plans)
    valid_plans = plans.select(
        "experiment", valid_planned_arms().alias("usable")
    ).filter(size("usable") > 0)

    def sum_weights(arms: Column) -> Column:
        return aggregate(
            arms["weight"], lit(0).cast("bigint"), lambda acc, weight: acc + weight
        )

    def compute_upper_bound(_: Column, index: Column) -> Column:
        cumulative_weight = sum_weights(F.slice("usable", 1, index + 1)).cast(
            "decimal(20)"
        )
        total = sum_weights(col("usable"))
        return call_function(
            "div", cumulative_weight * NUM_HASH_BUCKETS + total - 1, total
        )

    allocation = build_struct(
        experiment="experiment",
        arms="usable.arm",
        limits=transform("usable", compute_upper_bound),
    )
    num_batches = valid_plans.count() // _PLANS_PER_BATCH + 1
    batches = valid_plans.groupBy(
        pmod(F.hash("experiment"), num_batches).alias("bundle")
    )
    batches = materialize(batches.agg(collect_list(allocation).alias("splits")))
    unit_batches = units.select(
        unit_col, explode(sequence(lit(0), lit(num_batches - 1))).alias("bundle")
    )
    unit_plans = enrich(unit_batches, batches, ["bundle"], "inner").select(
        unit_col, inline("splits")
    )
    arm_index = size(
        F.filter("limits", lambda upper_bound: upper_bound <= col("ticket"))
    )
    return unit_plans.withColumn(
        "ticket", hash_bucket(col("experiment"), unit_col)
    ).select("experiment", unit_col, "ticket", get("arms", arm_index).alias("arm"))


def _create_plans_df(
    spark: SparkSession, plans: Mapping[str, Sequence[tuple[str, int]]]
) -> DataFrame:
    for experiment, arms in plans.items():
        if not arms or min(weight for _, weight in arms) <= 0:
            raise ValueError(
                f"experiment {experiment!r} needs arms, all with a positive weight"
            )
    schema = (
        "experiment string, planned_arms array<struct<arm: string, weight: bigint>>"
    )
    return spark.createDataFrame(list(plans.items()), schema)


def valid_planned_arms() -> Column:
    """The entries of an experiment's ``planned_arms`` that have a name and a positive weight."""
    return F.filter(
        "planned_arms", lambda entry: entry["arm"].isNotNull() & (entry["weight"] > 0)
    )


def enrolments(assignments: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return one row per known experiment and assigned user, with the experiment's settings and three flags.

    ``several_arms``: the user was assigned to more than one arm, and ``arm`` is null. ``unplanned_arm``: one of their
    arms is not in the plan. ``out_of_period``: their first assignment is outside the experiment period.
    """
    setting_cols = ["surface", "starts_at", "ends_at", "control_arm"]
    enriched = enrich(
        assignments,
        experiments.select("experiment", "planned_arms", *setting_cols),
        ["experiment"],
        "inner",
    )
    is_planned = coalesce(array_contains("planned_arms.arm", col("arm")), lit(False))
    enrolled = enriched.groupBy("user_id", "experiment", *setting_cols).agg(
        when(F.min("arm") == F.max("arm"), F.min("arm")).alias("arm"),
        F.min("assigned_at").alias("first_assigned_at"),
        (F.min("arm") != F.max("arm")).alias("several_arms"),
        bool_or(~is_planned).alias("unplanned_arm"),
    )
    return enrolled.withColumn(
        "out_of_period", ~in_time_range("first_assigned_at", "starts_at", "ends_at")
    )


def with_overlap_flag(enrolled: DataFrame) -> DataFrame:
    """Add ``in_other``: the user is also in another experiment on the same surface at an overlapping time."""
    experiment_period = struct("experiment", "starts_at", "ends_at")
    with_periods = enrolled.withColumn(
        "_joined",
        collect_list(experiment_period).over(Window.partitionBy("user_id", "surface")),
    )

    def overlaps(other: Column) -> Column:
        return (
            (other["experiment"] != col("experiment"))
            & (other["starts_at"] < col("ends_at"))
            & (col("starts_at") < other["ends_at"])
        )

    return with_periods.withColumn("in_other", exists("_joined", overlaps)).drop(
        "_joined"
    )


def with_inactivity_flag(
    enrolled: DataFrame, events: DataFrame, on: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Add ``inactive``: the user has no event between their first assignment and the end of the experiment.

    Only the last event before the end matters, so events are pre-aggregated to the latest per user and day.
    If an experiment ends partway through a day, all of that day's timestamps are kept.
    """
    event_date = day_of("ts")
    end_date = day_of("ends_at")
    partial_days = scalar(
        enrolled.filter(col("ends_at") > end_date), collect_set(end_date)
    )
    time_bucket = when(array_contains(partial_days, event_date), col("ts")).otherwise(
        event_date
    )
    latest_events = (
        events.withColumn("slot", time_bucket)
        .groupBy(*on, "slot")
        .agg(F.max("ts").alias("ts"))
    )
    matched = enrich(
        latest_events.select(*on, "ts"), enrolled, on, "inner", raw_facts=events
    )
    active_units = (
        matched.filter(in_time_range("ts", "first_assigned_at", "ends_at"))
        .groupBy(*UNIT_KEYS)
        .count()
    )
    return (
        enrolled.join(active_units, UNIT_KEYS, "left")
        .withColumn("inactive", col("count").isNull())
        .drop("count")
    )


def members(enrolled: DataFrame) -> DataFrame:
    """Return the enrolments eligible for analysis: a single arm, first assigned within the experiment period."""
    return enrolled.filter(~col("several_arms") & ~col("out_of_period")).select(
        *MEMBER_COLUMNS
    )


def exclusion_reason(*extra_flags: str) -> Column:
    """Build the ``reason`` column: the first flag that excludes an enrolled user from analysis, or null if none."""
    flags = ("several_arms", "out_of_period", *extra_flags)
    return first_matching_reason({flag: col(flag) for flag in flags}).alias("reason")


def check_sample_ratio(
    units: DataFrame, experiments: DataFrame, alpha: float = 0.001
) -> DataFrame:
    """Test for sample ratio mismatch (SRM). Return one row per planned arm, with its experiment's test result.

    Units in unplanned arms are excluded from the test and counted as ``unplanned_users``.
    """
    planned_arms = experiments.select("experiment", inline(valid_planned_arms()))
    arms = (
        union_all(
            [planned_arms, units.select("experiment", "arm", lit(1).alias("unit"))]
        )
        .groupBy("experiment", "arm")
        .agg(F.sum("weight").alias("weight"), count("unit").alias("observed"))
    )
    experiment_window = Window.partitionBy("experiment")
    is_planned = col("weight").isNotNull()
    observed = col("observed")
    expected = col("expected")
    sample_size = (
        F.sum(when(is_planned, observed)).over(experiment_window).cast("double")
    )
    arms = arms.withColumns(
        {
            "expected": safe_divide(
                sample_size * col("weight"), F.sum("weight").over(experiment_window)
            ),
            "unplanned_users": zero_if_null(
                F.sum(when(~is_planned, observed)).over(experiment_window)
            ),
            "df": (count("weight").over(experiment_window) - 1).cast("int"),
        }
    )
    statistic = F.sum(safe_divide(F.pow(observed - expected, 2), expected)).over(
        experiment_window
    )
    return (
        arms.filter(is_planned)
        .drop("weight")
        .withColumn("chi_square", when(col("df") > 0, statistic))
        .withColumn("p_value", chi_square_p_value("chi_square", "df"))
        .withColumn("mismatch", is_significant("p_value", alpha))
    )


def check_covariate_balance(
    units: DataFrame, users: DataFrame, dimensions: Sequence[str], alpha: float = 0.05
) -> DataFrame:
    """Test, for each experiment and user attribute, whether the attribute is independent of the arm."""
    enriched = units.select("experiment", "user_id", "arm").join(
        users, "user_id", "left"
    )
    segments = unpivot_segments(enriched, ["experiment", "arm"], dimensions)
    return chi_square(segments, "arm", "segment", ["experiment", "dimension"]).select(
        "experiment",
        "dimension",
        col("n").alias("users"),
        "df",
        "chi_square",
        "p_value",
        is_significant("p_value", alpha).alias("unbalanced"),
    )
