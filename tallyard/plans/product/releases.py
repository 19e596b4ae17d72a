"""Release health: adoption and crash rate by app build."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lag,
    lit,
    size,
    split,
    struct,
    when,
)

from tallyard.functions.columns import first_matching_reason, rows
from tallyard.functions.metrics import HAS_USER, USERS, DistinctCount
from tallyard.functions.numbers import safe_divide
from tallyard.functions.time import Period, day_of
from tallyard.operators.counting import bitmap_cardinality, build_id_bitmaps
from tallyard.operators.significance import with_z_test
from tallyard.session import materialize
from tallyard.sources.sinks import OutputDirectory, collect_distinct_days
from tallyard.sources.warehouse import Warehouse

# Builds above this z-score are flagged as regressions (one-sided significance level of 2.5%).
REGRESSION_Z_THRESHOLD = 1.959964

_VERSION_PATTERN = r"\A[0-9]{1,9}\.[0-9]{1,9}\.[0-9]{1,9}\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def release_health(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    target: str | None = None,
) -> DataFrame:
    """Compute daily adoption and crash rate per build, and flag crash rate regressions against the previous build.

    The build is parsed from the raw event properties; events without a valid one are grouped under null. Overwrites
    the ``release_health`` partitions in ``period`` (by default, all days with events), and writes ``unreadable`` with
    the number of unparseable events by reason.
    """
    period = period and period.whole_days()
    events = (
        Warehouse(spark, data_dir, verify=True)
        .table("shop_events", period)
        .filter(HAS_USER)
    )
    output = OutputDirectory(spark, target, "release_health")
    counts = {
        "users": USERS,
        "crashed": DistinctCount("user_id", "event_name = 'crash'"),
        "events": DistinctCount("unread_id"),
    }
    parsed_events = with_build_version(events).withColumn("event_date", day_of("ts"))
    parsed_events = parsed_events.withColumn(
        "unread_id", when(col("build").isNull(), col("event_id"))
    )
    bitmaps = materialize(
        build_id_bitmaps(parsed_events, ["event_date", "build", "fault"], counts)
    )
    errors_by_reason = bitmaps.dropna(subset="fault").groupBy(
        col("fault").alias("reason")
    )
    output.write(
        "unreadable", errors_by_reason.agg(bitmap_cardinality("events").alias("events"))
    )

    def count_users(*group_cols: str) -> DataFrame:
        merged = bitmaps.groupBy(*group_cols, "id_word").agg(
            *[bit_or(name).alias(name) for name in ("users", "crashed")]
        )
        return merged.groupBy(*group_cols).agg(
            bitmap_cardinality("users").alias("n_build"),
            bitmap_cardinality("crashed").alias("hits_build"),
        )

    def lag_by_build(col_name: str) -> Column:
        window = Window.partitionBy("event_date", col("build").isNull())
        return lag(col_name).over(
            window.orderBy(split("build", r"\.").cast("array<int>"), "build")
        )

    lag_cols = {
        "previous": "build",
        "n_previous": "n_build",
        "hits_previous": "hits_build",
    }
    builds = count_users("event_date", "build").withColumns(
        {name: lag_by_build(source_col) for name, source_col in lag_cols.items()}
    )
    daily_totals = count_users("event_date").select(
        "event_date", col("n_build").alias("everyone")
    )
    report = with_z_test(
        builds.join(daily_totals, "event_date"), "previous", "build"
    ).select(
        "event_date",
        "build",
        col("n_build").alias("users"),
        col("hits_build").alias("crashed_users"),
        col("rate_build").alias("crash_rate"),
        safe_divide("n_build", "everyone").alias("adoption"),
        col("previous").alias("previous_build"),
        "z",
        coalesce(col("z") > REGRESSION_Z_THRESHOLD, lit(False)).alias("worse"),
    )
    return output.write_days(
        "release_health",
        report,
        period.days() if period else collect_distinct_days(bitmaps, "event_date"),
    )


def with_build_version(events: DataFrame) -> DataFrame:
    """Replace ``props`` with the parsed ``build`` version, such as ``4.10.1``, or the failure reason in ``fault``."""
    # Spark partially parses JSON that is truncated or has trailing content. It only reaches the appended null sentinel
    # if the value is well-formed.
    parsed_props = from_json(
        concat(lit("["), "props", lit(",null]")),
        "array<struct<build: string>>",
        _STRICT_JSON_OPTIONS,
    )
    parsed_events = events.select("*", rows(struct(parsed_props.alias("_values"))))
    raw_build = get("_values", 0)["build"]
    error_reason = first_matching_reason(
        {
            "no_props": col("props").isNull(),
            "not_an_object": get("_values", 0).isNull() | (size("_values") != 2),
            "no_build": raw_build.isNull(),
            "not_a_version": ~raw_build.rlike(_VERSION_PATTERN),
        }
    )
    return parsed_events.withColumns(
        {"build": when(error_reason.isNull(), raw_build), "fault": error_reason}
    ).drop("props", "_values")
