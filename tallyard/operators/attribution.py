"""Markov chain attribution of first purchases to channels, based on removal effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, lit

from tallyard.functions.columns import build_struct, rows
from tallyard.functions.metrics import HAS_USER, IS_PAID
from tallyard.functions.numbers import zero_if_null, safe_divide
from tallyard.functions.text import UNKNOWN
from tallyard.operators.cohorts import VISIT_ORDER
from tallyard.operators.elimination import solve_with_diagonal
from tallyard.operators.joins import enrich, scalar
from tallyard.operators.ordering import SortedBlocks
from tallyard.session import materialize


def count_channel_transitions(visits: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count channel transitions between each user's consecutive visits, up to their first paid order.

    Returns one row per ``previous`` channel (null at the start of a journey) and ``channel``. ``moves`` counts
    all transitions, and ``converting_moves`` counts those in journeys that end in a purchase.
    """
    first_orders = (
        purchases.filter(IS_PAID).groupBy("user_id").agg(F.min("ts").alias("bought_at"))
    )
    touchpoints = (
        visits.filter(HAS_USER)
        .select("user_id", *VISIT_ORDER, "channel")
        .fillna(UNKNOWN, "channel")
    )
    journeys = (
        enrich(touchpoints, first_orders, ["user_id"])
        .filter(col("bought_at").isNull() | (col("ts") <= col("bought_at")))
        .select(*touchpoints.columns, col("bought_at").isNotNull().alias("converts"))
        .distinct()
    )
    transitions = (
        SortedBlocks.of(journeys, ["user_id"], VISIT_ORDER)
        .with_previous("previous", col("channel"))
        .frame
    )
    return transitions.groupBy("previous", "channel").agg(
        count("*").alias("moves"), count_if("converts").alias("converting_moves")
    )


def removal_effects(transitions: DataFrame) -> DataFrame:
    """Compute the conversion probability with and without each channel, and the buyers attributed to it.

    Removing a channel reduces conversion by the probability of ever reaching it times the probability of converting
    from it. Both are derived for all channels from one matrix: the visit counts on the diagonal minus the transition
    counts from :func:`count_channel_transitions`. The first uses the diagonal of its inverse, and the second comes
    from solving the linear system with the purchase counts as the right-hand side.
    """
    transitions = materialize(transitions)
    channels = _index_channels(transitions)
    channel_indices = channels.select("channel", "number")
    incoming_edges = enrich(
        transitions, channel_indices.toDF("channel", "col"), ["channel"], "inner"
    )
    channel_edges = enrich(
        incoming_edges,
        channel_indices.toDF("previous", "row"),
        ["previous"],
        "inner",
        raw_facts=transitions,
    )
    matrix_entries = channel_edges.select("row", "col", -col("moves")).union(
        channels.select("number", "number", "visits")
    )
    purchases = channels.select("number", "purchases").toDF("row", "value")
    solution_df = solve_with_diagonal(
        matrix_entries.toDF("row", "col", "value"), purchases
    )

    journey_starts = transitions.filter(col("previous").isNull())
    num_journeys, num_buyers = journey_starts.agg(
        zero_if_null(F.sum("moves")), zero_if_null(F.sum("converting_moves"))
    ).first()
    lost_buyers = least(
        greatest(col("solution") / col("diagonal"), lit(0)), lit(num_buyers)
    )
    channel_losses = materialize(
        solution_df.select(col("state").alias("number"), lost_buyers.alias("lost"))
    )
    return channel_indices.join(channel_losses, "number").select(
        "channel",
        safe_divide(lit(num_buyers), lit(num_journeys)).alias("base_probability"),
        safe_divide(num_buyers - col("lost"), lit(num_journeys)).alias(
            "removed_probability"
        ),
        safe_divide("lost", lit(num_buyers)).alias("removal_effect"),
        (num_buyers * safe_divide("lost", scalar(channel_losses, F.sum("lost")))).alias(
            "credited_buyers"
        ),
    )


def _index_channels(transitions: DataFrame) -> DataFrame:
    """Return each channel's 0-based index (``number``), its ``visits`` and its last-touch ``purchases``."""
    # A channel's last-touch purchases are its incoming converting transitions minus its outgoing ones.
    incoming = build_struct(
        channel="channel", visits="moves", purchases="converting_moves"
    )
    outgoing = build_struct(
        channel="previous", visits=lit(0), purchases=-col("converting_moves")
    )
    totals = transitions.select(rows(incoming, outgoing)).dropna().groupBy("channel")
    totals = totals.agg(
        F.sum("visits").alias("visits"), F.sum("purchases").alias("purchases")
    )
    return materialize(
        SortedBlocks.of(totals, (), ["channel"])
        .with_sums(lit(1), "number", "all")
        .frame.drop("all")
    )
