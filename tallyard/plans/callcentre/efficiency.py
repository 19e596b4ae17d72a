"""Call-centre agent efficiency: missed-call rate, wait time and outbound call volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    hour,
    lit,
    when,
)

from tallyard.functions.numbers import zero_if_null, safe_divide, weighted_mean
from tallyard.functions.time import period_start
from tallyard.models.clusters import with_clusters
from tallyard.operators import agents
from tallyard.operators.agents import HAS_AGENT, HAS_VALID_WAIT, IS_INBOUND
from tallyard.operators.joins import join_group_stats
from tallyard.operators.multiplicity import adjust_many_p_values
from tallyard.operators.prepare import count_quality_issues
from tallyard.operators.significance import with_z_test
from tallyard.session import materialize
from tallyard.sources.sinks import OutputDirectory
from tallyard.sources.warehouse import Warehouse

MIN_CALLS = 10

# Output column names for each criterion's threshold and breach flag.
_THRESHOLD_COLUMNS = {
    "missed_share": "missed_limit",
    "mean_wait": "wait_limit",
    "outbound_per_day": "outbound_limit",
}
_FLAG_COLUMNS = {
    "missed_share": "misses_many",
    "mean_wait": "waits_long",
    "outbound_per_day": "calls_little",
}


def agent_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly workload and efficiency metrics per centre and agent; unanswered calls have no agent."""
    calls = _read_calls(Warehouse(spark, data_dir)).withColumn(
        "week_start", period_start("ts", "week")
    )
    return agents.agent_metrics(calls, ["centre_id", "agent_id", "week_start"]).drop(
        "judged_calls", "timed_calls"
    )


def call_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inbound calls per agent-hour, missed-call rate and mean wait time by centre and hour of day.

    Missed calls that correlate with load suggest a staffing problem rather than poor agent performance. An agent
    counts as active in any hour in which they have a call.
    """
    calls = _read_calls(Warehouse(spark, data_dir)).withColumn("hour", hour("ts"))
    per_agent = agents.agent_metrics(calls, ["centre_id", "hour", "agent_id"])
    agent_hours = zero_if_null(F.sum(when(expr(HAS_AGENT), col("active_days"))))
    return per_agent.groupBy("centre_id", "hour").agg(
        F.sum("inbound").alias("inbound"),
        agent_hours.alias("agent_hours"),
        safe_divide(F.sum("inbound"), agent_hours).alias("inbound_per_agent_hour"),
        weighted_mean("missed_share", "judged_calls").alias("missed_share"),
        weighted_mean("mean_wait", "timed_calls").alias("mean_wait"),
    )


def ineffective_agents(
    spark: SparkSession,
    data_dir: str,
    high_percentile: float = 0.9,
    low_percentile: float = 0.1,
    min_calls: int = MIN_CALLS,
    target: str | None = None,
) -> DataFrame:
    """Derive efficiency thresholds from percentiles over all agents, and return the agents who breach any of them.

    Writes ``criteria`` for all agents, ``thresholds``, and ``input_quality`` with counts of duplicate calls,
    calls without an agent and invalid wait times.
    """
    warehouse = Warehouse(spark, data_dir, verify=True)
    output = OutputDirectory(spark, target, "ineffective_agents")
    quality_checks = {
        "without_agent": ~expr(HAS_AGENT),
        "invalid_wait": ~expr(HAS_VALID_WAIT).eqNullSafe(True),
    }
    output.write(
        "input_quality",
        count_quality_issues(warehouse.table("call_log"), ["call_id"], quality_checks),
    )

    calls = _read_calls(warehouse).filter(HAS_AGENT)
    criteria = output.write(
        "criteria", agents.efficiency_criteria(calls, ["agent_id"], min_calls)
    )
    thresholds = output.write(
        "thresholds",
        agents.efficiency_thresholds(criteria, high_percentile, low_percentile),
    )
    threshold_map = dict(
        thresholds.select("criterion", "threshold").take(len(agents.CRITERIA))
    )
    with_thresholds = criteria.withColumns(
        {
            column: lit(threshold_map.get(name)).cast("double")
            for name, column in _THRESHOLD_COLUMNS.items()
        }
    )
    flagged = with_thresholds.withColumns(
        {
            _FLAG_COLUMNS[name]: flag
            for name, flag in agents.threshold_breaches(threshold_map).items()
        }
    )
    return flagged.filter(greatest(*_FLAG_COLUMNS.values()))


def centre_efficiency_thresholds(
    spark: SparkSession,
    data_dir: str,
    high_percentile: float = 0.9,
    low_percentile: float = 0.1,
    min_calls: int = MIN_CALLS,
) -> DataFrame:
    """Compute efficiency thresholds per centre, so that agents are compared with peers who serve the same callers."""
    calls = _read_calls(Warehouse(spark, data_dir)).filter(HAS_AGENT)
    criteria = agents.efficiency_criteria(calls, ["centre_id", "agent_id"], min_calls)
    return agents.efficiency_thresholds(
        criteria, high_percentile, low_percentile, ["centre_id"]
    )


def missed_call_tests(
    spark: SparkSession, data_dir: str, min_calls: int = MIN_CALLS
) -> DataFrame:
    """Run a z-test of each agent's missed-call rate against all other agents, correcting for multiple comparisons.

    With one test per agent, unadjusted p-values would give many false positives. Returns Bonferroni, Holm and
    Benjamini-Hochberg adjusted p-values, from most to least conservative.
    """
    predicate = f"{HAS_AGENT} AND {IS_INBOUND} AND is_missed IS NOT NULL"
    calls = Warehouse(spark, data_dir).distinct(
        "call_log", "agent_id", "is_missed", where=predicate
    )
    per_agent = materialize(
        calls.groupBy("agent_id").agg(
            count("*").alias("n_agent"), count_if("is_missed").alias("hits_agent")
        )
    )
    totals = per_agent.agg(
        F.sum("n_agent").alias("n_all"), F.sum("hits_agent").alias("hits_all")
    )
    agent_vs_others = join_group_stats(per_agent, totals).withColumns(
        {
            f"{stat}_others": col(f"{stat}_all") - col(f"{stat}_agent")
            for stat in ("n", "hits")
        }
    )
    tests = with_z_test(agent_vs_others, "others", "agent").select(
        "agent_id",
        col("n_agent").alias("calls"),
        col("hits_agent").alias("missed"),
        when(col("n_agent") >= min_calls, col("p_value")).alias("p_value"),
    )
    return adjust_many_p_values(
        tests, {"p_bonferroni": "bonferroni", "p_holm": "holm", "p_bh": "bh"}
    )


def agent_clusters(
    spark: SparkSession,
    data_dir: str,
    min_calls: int = MIN_CALLS,
    target: str | None = None,
) -> DataFrame:
    """Group agents into up to four clusters by missed-call rate and mean wait time; cluster 1 is the most efficient.

    Writes ``clusters`` with each cluster's size and unscaled feature means.
    """
    predicate = (
        f"{HAS_AGENT} AND {IS_INBOUND} AND is_missed IS NOT NULL AND {HAS_VALID_WAIT}"
    )
    features = ["missed_share", "mean_wait"]
    calls = _read_calls(Warehouse(spark, data_dir, verify=True)).filter(predicate)
    criteria = agents.efficiency_criteria(calls, ["agent_id"], min_calls)
    clustered = with_clusters(
        materialize(criteria.select("agent_id", *features).dropna()), features
    )
    means = [avg(name).alias(name) for name in features]
    summary = clustered.groupBy("cluster").agg(count("*").alias("agents"), *means)
    OutputDirectory(spark, target, "agent_clusters").write("clusters", summary)
    return clustered


def _read_calls(warehouse: Warehouse) -> DataFrame:
    metric_input_cols = ["direction", "is_missed", "wait_s", "talk_s"]
    return warehouse.distinct(
        "call_log", "centre_id", "agent_id", "ts", *metric_input_cols
    )
