"""Find connected components in large candidate buckets without enumerating all pairs.

Each bucket's nodes are hashed into blocks. A task compares a pair of blocks (a tile) in one vectorized operation and
emits only a spanning forest of the edges it finds. Initially each block is compared with only a few others, so the cost
is linear in the number of nodes. This connects most of a near-duplicate cluster, after which the bucket's largest
component no longer needs to probe for edges. The remaining nodes probe more blocks each round until all are covered.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    explode,
    flatten,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyard.functions.columns import build_struct
from tallyard.operators.graph import connected_components
from tallyard.operators.joins import enrich
from tallyard.session import materialize, register_pickle_by_value, shuffle_partitions

register_pickle_by_value(__name__)

# Approximate number of unit-weight nodes per block.
BLOCK_SIZE = 1024

_FIRST_REACH, _REACH_GROWTH = 2, 4

# Takes a tile and its probe (asks) and target (answers) masks, and returns a probe-by-target adjacency matrix.
EdgePredicate = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]


def connect(
    candidates: DataFrame,
    labels: DataFrame,
    find_edges: Callable[[DataFrame], DataFrame],
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``labels`` (``node``, ``component``) after merging all components connected within a bucket.

    ``candidates`` has a ``bucket``, a labelled ``node``, its ``weight``, and flags marking it as a probe (``asks``) or
    a target (``answers``) in that bucket. Each endpoint of an edge must be a probe in a bucket where the other is a
    target. ``find_edges`` receives these rows assigned to tiles, as expected by :func:`tile_links`, and returns
    materialized edges ``(a, b)`` between components.
    """
    reach = _FIRST_REACH
    while True:
        component_sizes = materialize(labels.groupBy("component").count())
        labelled = materialize(
            candidates.join(
                enrich(labels, component_sizes, ["component"], "inner"), "node"
            )
        )
        buckets = materialize(_find_unresolved_buckets(labelled, block_size))
        (required_reach,) = buckets.agg(F.max("cycle")).first()
        if required_reach is None:
            return labels
        members = enrich(labelled, buckets, ["bucket"])
        is_probe = col("asks") & (col("component") != coalesce("largest", "component"))
        labels = merged(
            labels,
            find_edges(
                _dealt(
                    members.dropna(subset="cycle").withColumn("asks", is_probe), reach
                )
            ),
        )
        if required_reach <= reach:
            return labels
        is_fully_compared = is_probe & (col("cycle") <= reach)
        candidates = members.withColumn(
            "asks", col("asks") & ~is_fully_compared
        ).select(*candidates.columns)
        reach *= _REACH_GROWTH


def tile_links(tiles: DataFrame, is_edge: EdgePredicate) -> DataFrame:
    """Return the tiles' spanning edges (``pivot``, ``node``), deduplicated to one per component pair ``(a, b)``."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        nodes, components, is_probe, is_target = (
            tile[name].to_numpy() for name in ("node", "component", "asks", "answers")
        )
        probe_idx, target_idx = np.nonzero(
            is_edge(tile, is_probe, is_target)
            & (components[is_probe, None] != components[is_target])
        )
        row_pairs = np.stack(
            [np.flatnonzero(is_probe)[probe_idx], np.flatnonzero(is_target)[target_idx]]
        )
        row_pairs = row_pairs[:, spanning_forest(components[row_pairs])]
        return pa.table(
            [*nodes[row_pairs], *np.sort(components[row_pairs], axis=0)],
            ["pivot", "node", "a", "b"],
        )

    # Tiles are small but compute-heavy, so set the partition count explicitly to stop Spark from coalescing them.
    num_partitions = shuffle_partitions(tiles.sparkSession)
    keys = ["bucket", "asking", "answering"]
    edges = (
        tiles.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .applyInArrow(find_tile_edges, "pivot long, node long, a long, b long")
    )
    return (
        edges.groupBy("a", "b")
        .agg(F.min(struct("pivot", "node")).alias("pair"))
        .select("pair.*", "a", "b")
    )


def merged(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges`` and return the updated node labels."""
    if edges.isEmpty():
        return labels
    relabelled = enrich(
        labels, connected_components(edges).toDF("component", "merged"), ["component"]
    )
    return materialize(
        relabelled.select("node", coalesce("merged", "component").alias("component"))
    )


def spanning_forest(endpoints: np.ndarray) -> np.ndarray:
    """Return the indices of edges that form a spanning forest. ``endpoints`` has shape ``(2, num_edges)``."""
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    endpoints = node_indices.reshape(endpoints.shape)
    parent = np.arange(len(nodes))
    edge_indices = np.arange(endpoints.shape[1])
    forest_edges = [edge_indices[:0]]
    while (crosses_trees := endpoints[0] != endpoints[1]).any():
        edge_indices = edge_indices[crosses_trees]
        endpoints = endpoints[:, crosses_trees]
        low = endpoints.min(axis=0)
        high = endpoints.max(axis=0)
        # Attach each root to its smallest lower-numbered neighbour, which cannot create a cycle.
        np.minimum.at(parent, high, low)
        parent_edges = np.flatnonzero(parent[high] == low)
        forest_edges.append(
            edge_indices[
                parent_edges[np.unique(high[parent_edges], return_index=True)[1]]
            ]
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    return np.concatenate(forest_edges)


def _find_unresolved_buckets(labelled: DataFrame, block_size: int) -> DataFrame:
    """Return buckets that have probe nodes outside their ``largest`` target component, along with their block counts.

    Components are ranked by size across all buckets, so the lower-ranked endpoint of an edge is always a probe.
    """
    weights = [
        F.sum(when(col(side), col("weight")).otherwise(0)).alias(side)
        for side in ("asks", "answers")
    ]
    component_weights = labelled.groupBy("bucket", "count", "component").agg(*weights)
    largest = F.max(when(col("answers") > 0, struct("count", "component", "asks")))
    buckets = component_weights.groupBy("bucket").agg(
        largest["component"].alias("largest"),
        ceil((F.sum("asks") - largest["asks"]) / block_size).alias("asking"),
        ceil(F.sum("answers") / block_size).alias("answering"),
    )
    return buckets.filter("asking > 0").withColumn(
        "cycle", least("asking", "answering")
    )


def _dealt(members: DataFrame, reach: int) -> DataFrame:
    """Assign members to tiles, pairing blocks whose indices differ by less than ``reach`` modulo ``cycle``."""
    block_ids = {
        side: pmod(xxhash64("node", "bucket", lit(reach)), side)
        for side in ("asking", "answering")
    }

    def get_tiles(flag_col: str, other_side: str, direction: int) -> Column:
        def get_tiles_at_offset(offset: Column) -> Column:
            (start,) = (
                block + direction * offset
                for side, block in block_ids.items()
                if side != other_side
            )
            paired_blocks = sequence(
                pmod(start, "cycle"), col(other_side) - 1, col("cycle")
            )
            return transform(
                paired_blocks,
                lambda block: build_struct(**block_ids | {other_side: block}),
            )

        offsets = sequence(lit(0), least("cycle", lit(reach)) - 1)
        return when(
            col(flag_col), flatten(transform(offsets, get_tiles_at_offset))
        ).otherwise(array())

    all_tiles = array_union(
        get_tiles("asks", "answering", -1), get_tiles("answers", "asking", 1)
    )
    return members.withColumn("tile", explode(all_tiles)).select(
        "bucket",
        "tile.*",
        "node",
        "component",
        (col("asks") & (col("tile.asking") == block_ids["asking"])).alias("asks"),
        (col("answers") & (col("tile.answering") == block_ids["answering"])).alias(
            "answers"
        ),
    )
