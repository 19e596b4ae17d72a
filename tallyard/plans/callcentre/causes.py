"""Root-cause analysis of missed calls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, make_dt_interval, when

from tallyard.functions.time import MICROSECOND, day_of, interval
from tallyard.operators.spans import (
    compute_presence_deltas,
    compute_span_deltas,
    with_open_span_counts,
)
from tallyard.session import materialize
from tallyard.sources.sinks import OutputDirectory
from tallyard.sources.warehouse import Warehouse

_AGENT_KEYS = ("centre_id", "agent_id")


def missed_call_causes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the cause of each missed inbound call, with the queue length and on-duty and busy agent counts on arrival.

    A call routed to an agent is ``agent_busy`` if that agent was on a call in any centre, and ``agent_free`` otherwise;
    only the latter is attributable to the agent. Calls without an agent are ``unstaffed``, ``all_busy`` or, failing
    those, ``unrouted``. Writes agent ``shifts``, ``missed_calls``, and call counts ``by_centre`` and ``by_agent``.
    """
    calls = materialize(
        _get_call_intervals(Warehouse(spark, data_dir, verify=True).table("call_log"))
    )
    output = OutputDirectory(spark, target, "missed_call_causes")
    agent_calls = calls.dropna(subset="agent_id")
    agent_days = agent_calls.groupBy(*_AGENT_KEYS, day_of("ts").alias("shift_date"))
    shifts = output.write(
        "shifts",
        agent_days.agg(
            F.min("ts").alias("began_at"), F.max("ended_at").alias("ended_at")
        ),
    )

    inbound = calls.filter("direction = 'in'")
    answered = agent_calls.filter("answered_at < ended_at")
    # Add a microsecond to make the shift end inclusive.
    shift_deltas = compute_span_deltas(
        shifts, _AGENT_KEYS, "began_at", col("ended_at") + interval(MICROSECOND)
    )
    centre_deltas = {
        "waiting": compute_span_deltas(
            inbound.filter("ts < answered_at"), ["centre_id"], "ts", "answered_at"
        ),
        "on_duty": compute_presence_deltas(shift_deltas, _AGENT_KEYS),
        "talking": compute_presence_deltas(
            compute_span_deltas(answered, _AGENT_KEYS, "answered_at", "ended_at"),
            _AGENT_KEYS,
        ),
    }
    missed = materialize(
        with_open_span_counts(
            inbound.filter("is_missed"), ["centre_id"], "ts", centre_deltas
        )
    )
    missed = with_open_span_counts(
        missed, ["agent_id"], "ts", {"own_talks": centre_deltas["talking"]}
    )

    cause = (
        when(col("own_talks") > 0, "agent_busy")
        .when(col("agent_id").isNotNull(), "agent_free")
        .when(col("on_duty") == 0, "unstaffed")
        .when(col("talking") == col("on_duty"), "all_busy")
        .otherwise("unrouted")
    )
    others_waiting = col("waiting") - (col("ts") < col("answered_at")).cast("int")
    columns = (
        "call_id",
        *_AGENT_KEYS,
        others_waiting.alias("waiting"),
        "on_duty",
        "talking",
        cause.alias("cause"),
    )
    classified = output.write("missed_calls", missed.select(*columns))
    call_count = count("*").alias("calls")
    output.write("by_centre", classified.groupBy("centre_id", "cause").agg(call_count))
    output.write(
        "by_agent",
        classified.dropna(subset="agent_id")
        .groupBy("agent_id", "cause")
        .agg(call_count),
    )
    return classified


def _get_call_intervals(calls: DataFrame) -> DataFrame:
    """Deduplicate calls and derive ``answered_at`` (end of the wait from ``ts``) and ``ended_at`` (end of talk time)."""

    def to_interval(seconds: Column) -> Column:
        return make_dt_interval(secs=greatest(seconds, lit(0)))

    answered_at = col("ts") + to_interval(col("wait_s"))
    ended_at = answered_at + to_interval(when(~col("is_missed"), col("talk_s")))
    return (
        calls.distinct()
        .withColumns({"answered_at": answered_at, "ended_at": ended_at})
        .drop("wait_s", "talk_s")
    )
