"""Funnel and path analysis: step conversion, time between steps and event transitions."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_position,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    first,
    flatten,
    get,
    lag,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tallyard.functions.columns import alias_columns, build_struct, rows
from tallyard.functions.numbers import zero_if_null, safe_divide
from tallyard.functions.time import (
    bucket_start,
    interval,
    seconds_between,
    in_time_range,
)
from tallyard.operators.joins import enrich
from tallyard.operators.ordering import SortedBlocks
from tallyard.operators.quantiles import quantile, rank_distinct_values
from tallyard.session import materialize

MODES = ("ordered", "unordered")

_SLOT_WIDTH = timedelta(minutes=5)


def compute_funnel_progress(
    events: DataFrame,
    steps: Sequence[str],
    conversion_window: timedelta,
    unit_keys: Sequence[str] = ("user_id",),
    event_col: str = "event_name",
) -> DataFrame:
    """Return one row per unit that enters the funnel, with its ``ordered`` and ``unordered`` completed step counts.

    A unit enters once, at its earliest event of the first step, which starts its ``conversion_window`` (end exclusive).
    In ordered mode, each step is the earliest match strictly after the previous one. In unordered mode, a step is
    complete when it and all earlier steps have occurred. Duplicate events have no effect. ``reached_at`` lists
    the timestamps of the steps completed in order.

    Events are scanned twice: for entries, then for steps within the window. Each five-minute bucket keeps only the few
    events that could advance the funnel from some step, which avoids collecting all of a unit's events in one task.
    """
    if not steps:
        raise ValueError("a funnel needs at least one step")
    step_events = (
        events.dropna(subset=list(unit_keys))
        .filter(col(event_col).isin(list(steps)))
        .select(*unit_keys, "ts", event_col)
    )
    entered_at = F.min(when(col(event_col) == steps[0], col("ts"))).alias("entered_at")
    entries = materialize(
        step_events.groupBy(*unit_keys).agg(entered_at, count("*").alias("events"))
    )
    events_in_window = enrich(
        step_events,
        entries.drop("events"),
        unit_keys,
        "inner",
        raw_facts=entries,
        weight="events",
    ).filter(
        in_time_range(
            "ts", "entered_at", col("entered_at") + interval(conversion_window)
        )
    )

    buckets = events_in_window.groupBy(
        *unit_keys, "entered_at", bucket_start("ts", _SLOT_WIDTH).alias("slot")
    )
    buckets = buckets.agg(
        sort_array(collect_set(build_struct(ts="ts", name=event_col))).alias("events")
    )
    candidates = array_distinct(
        concat(
            *[
                _match_ordered_steps("events", steps[start:])
                for start in range(len(steps))
            ]
        )
    )
    unit_events = buckets.groupBy(*unit_keys, "entered_at").agg(
        sort_array(flatten(collect_list(candidates))).alias("events")
    )
    has_occurred = array(
        *[array_contains("events.name", step) for step in steps], lit(False)
    )
    return unit_events.withColumn(
        "reached_at", _match_ordered_steps("events", steps)["ts"]
    ).select(
        *unit_keys,
        "entered_at",
        size("reached_at").alias("ordered"),
        (array_position(has_occurred, False) - 1).cast("int").alias("unordered"),
        "reached_at",
    )


def compute_step_durations(progress: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Compute ``users`` and quartiles of seconds since the previous step for each ``step`` after the first, even if unreached."""
    reached_steps = progress.select(
        "reached_at", posexplode("reached_at").alias("id", "ts")
    )
    ranked = rank_distinct_values(
        reached_steps, seconds_between(get("reached_at", col("id") - 1), "ts"), ["id"]
    )
    quartiles = {
        "q1_s": quantile(0.25),
        "median_s": quantile(0.5),
        "q3_s": quantile(0.75),
    }
    step_stats = ranked.groupBy("id").agg(
        F.sum("weight").alias("users"), *alias_columns(quartiles)
    )
    step_names = lit(list(steps))
    step_index = col("id").cast("int")
    step_grid = progress.sparkSession.range(1, len(steps), numPartitions=1)
    return step_grid.join(step_stats, "id", "left").select(
        (step_index + 1).alias("step"),
        step_names[step_index - 1].alias("from_event"),
        step_names[step_index].alias("to_event"),
        zero_if_null("users").alias("users"),
        *quartiles,
    )


def summarize_funnel(
    progress: DataFrame, steps: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``users`` who reach each ``step`` by ``mode`` and group, with conversion rates from the previous step
    (``step_rate``) and from funnel entry (``overall_rate``).
    """
    depth_counts = progress.groupBy(*by, *MODES).count()
    step_structs = [
        build_struct(
            mode=lit(mode),
            step=lit(step_number),
            event_name=lit(step),
            reached=col(mode) >= step_number,
        )
        for mode in MODES
        for step_number, step in enumerate(steps, start=1)
    ]
    counts = (
        depth_counts.select(*by, "count", rows(*step_structs))
        .groupBy("mode", *by, "step", "event_name")
        .agg(F.sum(when(col("reached"), col("count")).otherwise(0)).alias("users"))
    )
    step_window = Window.partitionBy("mode", *by).orderBy("step")
    return counts.withColumns(
        {
            "step_rate": safe_divide("users", lag("users").over(step_window)),
            "overall_rate": safe_divide("users", first("users").over(step_window)),
        }
    )


def count_event_transitions(
    events: DataFrame, session_gap: timedelta, event_col: str = "event_name"
) -> DataFrame:
    """Count transitions (``moves``) from each event (``source``) to the next (``destination``), with their ``share`` per source.

    A null source marks a session start and a null destination a session end; inactivity longer than ``session_gap``
    starts a new session. Events are deduplicated by user, name and timestamp, and timestamp ties are broken by
    ascending ``event_id``.
    """
    deduplicated = (
        events.dropna(subset=["user_id", event_col])
        .groupBy("user_id", "ts", event_col)
        .agg(F.min("event_id").alias("event_id"))
    )
    lagged = SortedBlocks.of(
        deduplicated, ["user_id"], ["ts", "event_id"]
    ).with_previous("before", struct("ts", event_col))
    source = when(
        col("ts") <= col("before.ts") + interval(session_gap), col("before")[event_col]
    )
    counts = lagged.frame.groupBy(
        source.alias("source"), col(event_col).alias("destination")
    ).count()

    # Session exits at an event equal its incoming transitions minus its outgoing transitions.
    transition_count = col("count")
    session_end = lit(None)
    with_exits = rows(
        build_struct(
            source="source", destination="destination", moves=transition_count
        ),
        build_struct(
            source="destination", destination=session_end, moves=transition_count
        ),
        build_struct(source="source", destination=session_end, moves=-transition_count),
    )
    transitions = (
        counts.select(with_exits)
        .groupBy("source", "destination")
        .agg(F.sum("moves").alias("moves"))
    )
    share = safe_divide("moves", F.sum("moves").over(Window.partitionBy("source")))
    return transitions.filter(col("moves") > 0).withColumn("share", share)


def _match_ordered_steps(events_col: str, steps: Sequence[str]) -> Column:
    """Match each step to its first event strictly after the previous step's match. Events must be sorted by time."""

    def extend_path(path: Column, event: Column) -> Column:
        is_later = (size(path) == 0) | (
            event["ts"] > try_element_at(path, lit(-1))["ts"]
        )
        is_next_step = event["name"] == get(lit(list(steps)), size(path))
        return when(is_next_step & is_later, array_append(path, event)).otherwise(path)

    return aggregate(events_col, F.slice(events_col, 1, 0), extend_path)
