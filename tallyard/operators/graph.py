"""Connected components of the user contact graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from tallyard.functions.columns import build_struct, rows
from tallyard.functions.numbers import zero_if_null
from tallyard.operators.joins import enrich
from tallyard.session import materialize


def find_contact_groups(messages: DataFrame) -> DataFrame:
    """Return every sender or receiver with their ``group_id``, ``group_size`` and number of ``contacts``.

    Two users are contacts if each has messaged the other. A group is a connected component, labelled by its lowest user id.
    """
    sender = col("user_id")
    receiver = col("receiver_id")
    edges = materialize(
        messages.filter(sender != receiver)
        .groupBy(
            least(sender, receiver).alias("a"), greatest(sender, receiver).alias("b")
        )
        .agg((bool_or(sender < receiver) & bool_or(sender > receiver)).alias("mutual"))
        .filter("mutual")
        .select("a", "b")
    )
    endpoints = edges.select(explode(array("a", "b")).alias("node"))
    degrees = endpoints.groupBy("node").agg(count("*").alias("contacts"))
    nodes = materialize(connected_components(edges).join(degrees, "node"))
    groups = nodes.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    memberships = enrich(nodes, groups, ["component"], "inner").withColumnRenamed(
        "node", "user_id"
    )
    users = (
        messages.select(explode(array(sender, receiver)).alias("user_id"))
        .dropna()
        .distinct()
    )
    return users.join(memberships, "user_id", "left").select(
        "user_id",
        coalesce("group_id", "user_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        zero_if_null("contacts").alias("contacts"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the materialized edges ``(a, b)`` with a ``component``: the id of a node in its component.

    Each round contracts every node into the lowest-ranked of itself and its neighbours, until no edges remain. The first
    round ranks by id, which immediately collapses stars centred on their lowest id. Later rounds rank by reseeded hashes,
    which shrink any graph, including long chains, by a constant fraction (Bögeholz, Brand and Todor, ICDE 2020). The final
    labels are then propagated back through the rounds.
    """
    leaders_by_round: list[DataFrame] = []
    while not leaders_by_round or not edges.isEmpty():
        leaders_by_round.append(
            materialize(_choose_leaders(edges, seed=len(leaders_by_round)))
        )
        edges = materialize(_contract_edges(edges, leaders_by_round[-1]))

    labels = leaders_by_round.pop()
    # A leader id may refer to different nodes in different rounds, but always within the same component.
    for leaders in reversed(leaders_by_round):
        propagated = enrich(leaders, labels.toDF("leader", "above"), ["leader"])
        labels = materialize(
            propagated.select("node", coalesce("above", "leader").alias("leader"))
        )
    return labels.toDF("node", "component")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.select(
        rows(
            *[
                build_struct(node=node, option=candidate)
                for node in "ab"
                for candidate in "ab"
            ]
        )
    )
    sort_key = xxhash64(lit(seed), "option") if seed else col("option")
    return candidates.groupBy("node").agg(min_by("option", sort_key).alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    with_leaders = edges
    for endpoint in "ab":
        with_leaders = enrich(
            with_leaders,
            leaders.toDF(endpoint, f"{endpoint}_leader"),
            [endpoint],
            "inner",
            raw_facts=edges,
        )
    endpoints = col("a_leader"), col("b_leader")
    return (
        with_leaders.filter(endpoints[0] != endpoints[1])
        .select(least(*endpoints).alias("a"), greatest(*endpoints).alias("b"))
        .distinct()
    )
