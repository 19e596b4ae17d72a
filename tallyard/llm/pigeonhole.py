"""Exact Hamming-distance search over 64-bit fingerprints, using the generalised pigeonhole principle.

The bits are split into m partitions. If the per-partition thresholds (each at least -1) sum to ``distance - m + 1``,
any two fingerprints within that distance are within the threshold of at least one partition (Qin et al., "GPH:
Similarity Search in Hamming Space", ICDE 2018). Correlated bits are grouped to concentrate skew in a few partitions.
Each fingerprint is assigned the thresholds with the lowest estimated cost, skipping partitions where it has many
neighbours. It probes every value within those thresholds and is compared with the fingerprints indexed under that value.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_list, lit, when, xxhash64

from tallyard.llm.batches import map_batches
from tallyard.llm.blocks import BLOCK_SIZE, connect, spanning_forest, tile_links
from tallyard.operators.graph import connected_components
from tallyard.operators.joins import enrich
from tallyard.session import materialize, register_pickle_by_value, shuffle_partitions

register_pickle_by_value(__name__)

FINGERPRINT_BITS = 64

# Shuffling one probe takes about as long as comparing this many candidates.
_PROBE_COST = 50

# Values are counted in slices of at most this many bits, so the histograms have a fixed size.
_SLICE_BITS = 13

_ROWS_PER_CHUNK = 2048

BitPartitions = Sequence[Sequence[int]]


def find_hamming_components(
    fingerprints: DataFrame,
    distance: int,
    partitions: int | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the connected ``component`` of each fingerprint (``node``) with a neighbour within ``distance`` bits.

    Some fingerprints without neighbours may also be returned. ``fingerprints`` must be materialized and have distinct
    values in its ``fingerprint`` column. The number of bit ``partitions`` affects performance but not the result, and
    defaults to the lowest-cost choice for the fingerprint count.
    """
    bucketed = materialize(assign_buckets(fingerprints, distance, partitions))
    oversized = materialize(
        bucketed.groupBy("bucket")
        .count()
        .filter(col("count") > block_size)
        .select("bucket")
    )
    labels = connected_components(
        materialize(
            _find_bucket_edges(
                enrich(bucketed, oversized, ["bucket"], "anti"), distance
            )
        )
    )
    if oversized.isEmpty():
        return labels

    def is_within_distance(
        tile: pa.Table, probe_rows: np.ndarray, indexed_rows: np.ndarray
    ) -> np.ndarray:
        nodes = tile["node"].to_numpy()
        return _hamming_distances(nodes[probe_rows], nodes[indexed_rows]) <= distance

    bucketed = materialize(
        enrich(bucketed, oversized, ["bucket"], "semi").withColumn("weight", lit(1))
    )
    all_nodes = labels.join(bucketed.select("node").distinct(), "node", "full")
    labels = materialize(
        all_nodes.withColumn("component", coalesce("component", "node"))
    )
    return connect(
        bucketed,
        labels,
        lambda tiles: materialize(
            tile_links(tiles, is_within_distance).select("a", "b")
        ),
        block_size,
    )


def assign_buckets(
    fingerprints: DataFrame, distance: int, partitions: int | None = None
) -> DataFrame:
    """Assign each ``node`` to a ``bucket`` for every value it is indexed under (``answers``) or probes (``asks``)."""
    if not 0 <= distance < FINGERPRINT_BITS or partitions not in (
        None,
        *range(1, distance + 2),
    ):
        raise ValueError(
            "distance must be between 0 and 63, and partitions between 1 and distance + 1"
        )
    count, correlations = bit_correlations(fingerprints)
    bit_groups = group_bits(
        correlations, partitions or choose_partition_count(count, distance)
    )
    histograms = _compute_histograms(fingerprints, bit_groups)

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distance_tables = [
            [_shares_by_distance(histogram, distance) for histogram in group]
            for group in histograms
        ]
        for values in _iter_fingerprint_chunks(batches):
            yield from _probes(
                values,
                bit_groups,
                allocate_thresholds(
                    _estimate_costs(values, bit_groups, distance_tables, count)
                ),
            )

    repartitioned = fingerprints.repartition(
        shuffle_partitions(fingerprints.sparkSession), "fingerprint"
    )
    probes = map_batches(
        repartitioned,
        generate_probes,
        "part int, value bigint, node bigint, asks boolean, answers boolean",
    )
    return probes.select(
        xxhash64("part", "value").alias("bucket"), "node", "asks", "answers"
    )


def bit_correlations(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Return the fingerprint count and a matrix of how far each bit pair deviates from 50% agreement.

    Unlike Pearson's coefficient, this also treats near-constant bits as correlated.
    """

    def compute_sign_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for values in _iter_fingerprint_chunks(batches):
            signs = 2.0 * _extract_bits(values) - 1
            yield (signs.T @ signs).astype(np.int64).ravel()

    products = _sum_batch_counts(
        fingerprints, compute_sign_products, FINGERPRINT_BITS * FINGERPRINT_BITS
    ).reshape(FINGERPRINT_BITS, FINGERPRINT_BITS)
    return int(products[0, 0]), np.abs(products) / max(products[0, 0], 1)


def group_bits(correlations: np.ndarray, partitions: int) -> list[list[int]]:
    """Greedily group the bits into partitions of near-equal width.

    Each partition is seeded with the most correlated unassigned bit, then adds the bits most correlated with its members.
    """
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for width in _partition_widths(partitions):
        group = [
            unassigned.pop(
                correlations[np.ix_(unassigned, unassigned)].sum(axis=1).argmax()
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(
                    correlations[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(group)
    return groups


def choose_partition_count(count: int, distance: int) -> int:
    """Return the lowest-cost partition count for uniformly distributed fingerprints.

    Larger corpora favour wider partitions.
    """

    def estimate_cost(partitions: int) -> float:
        costs = [
            _hamming_ball_sizes(width, distance) * (_PROBE_COST + count / 2**width)
            for width in _partition_widths(partitions)
        ]
        (thresholds,) = allocate_thresholds(np.array([costs]))
        return sum(
            part_costs[threshold]
            for part_costs, threshold in zip(costs, thresholds, strict=True)
            if threshold >= 0
        )

    return min(range(1, distance + 2), key=estimate_cost)


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds that guarantee no false negatives.

    ``costs`` is indexed by fingerprint, partition and threshold (from 0). A threshold t covers t + 1 differing bits,
    and the total coverage must be ``distance + 1``. Dynamic programming tracks the minimum cost of each total coverage
    over the partitions processed so far.
    """
    count, partitions, required = costs.shape
    coverage_costs = np.pad(costs, ((0, 0), (0, 0), (1, 0)))
    min_costs, choices = coverage_costs[:, 0], [
        np.broadcast_to(np.arange(required + 1), (count, required + 1))
    ]
    for part in range(1, partitions):
        options = [
            coverage_costs[:, part, : total + 1] + min_costs[:, total::-1]
            for total in range(required + 1)
        ]
        choices.append(np.stack([option.argmin(axis=1) for option in options], axis=1))
        min_costs = np.stack([option.min(axis=1) for option in options], axis=1)

    coverage = np.empty((count, partitions), np.int64)
    remaining = np.full(count, required)
    for part in reversed(range(partitions)):
        coverage[:, part] = choices[part][np.arange(count), remaining]
        remaining -= coverage[:, part]
    return coverage - 1


def _compute_histograms(
    fingerprints: DataFrame, bit_groups: BitPartitions
) -> list[list[np.ndarray]]:
    """Return a normalised histogram of fingerprint values for each slice of each bit partition."""
    slices = [bits for group in bit_groups for bits in _split_bit_group(group)]
    sizes = [1 << len(bits) for bits in slices]

    def count_slice_values(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for values in _iter_fingerprint_chunks(batches):
            yield np.concatenate(
                [
                    np.bincount(_project_bits(values, bits), minlength=1 << len(bits))
                    for bits in slices
                ]
            )

    counts = np.split(
        _sum_batch_counts(fingerprints, count_slice_values, sum(sizes)),
        np.cumsum(sizes),
    )
    frequencies = (slice_counts / max(slice_counts.sum(), 1) for slice_counts in counts)
    return [
        [next(frequencies) for _ in _split_bit_group(group)] for group in bit_groups
    ]


def _sum_batch_counts(
    fingerprints: DataFrame, count_fn: Callable[..., Iterator[np.ndarray]], size: int
) -> np.ndarray:
    """Sum the count arrays of length ``size`` that ``count_fn`` yields across all batches."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(count_fn(batches), np.zeros(size, np.int64))
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts != 0]}
        )

    summed = (
        map_batches(fingerprints, sum_partition, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    totals = np.zeros(size, np.int64)
    totals[summed[0].to_numpy()] = summed[1].to_numpy()
    return totals


def _shares_by_distance(histogram: np.ndarray, distance: int) -> np.ndarray:
    """Return the fraction of fingerprints at each exact Hamming distance from each slice value."""
    table = np.pad(histogram[:, None], ((0, 0), (0, distance)))
    values = np.arange(len(histogram))
    for bit in range(len(histogram).bit_length() - 1):
        table[:, 1:] += table[values ^ 1 << bit, :-1]
    return table


def _estimate_costs(
    values: np.ndarray,
    bit_groups: BitPartitions,
    distance_tables: list[list[np.ndarray]],
    count: int,
) -> np.ndarray:
    """Estimate the comparison and probe cost of each threshold, assuming a partition's slices are independent."""
    costs = []
    for group, slice_tables in zip(bit_groups, distance_tables, strict=True):
        fractions, *others = [
            table[_project_bits(values, bits)]
            for bits, table in zip(_split_bit_group(group), slice_tables, strict=True)
        ]
        distances = range(fractions.shape[1])
        for other in others:
            fractions = np.stack(
                [
                    (fractions[:, : total + 1] * other[:, total::-1]).sum(axis=1)
                    for total in distances
                ],
                1,
            )
        costs.append(
            count * fractions.cumsum(axis=1)
            + _PROBE_COST * _hamming_ball_sizes(len(group), distances[-1])
        )
    return np.stack(costs, axis=1)


def _probes(
    values: np.ndarray, bit_groups: BitPartitions, thresholds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for part, (group, part_thresholds) in enumerate(
        zip(bit_groups, thresholds.T, strict=True)
    ):
        projected = _project_bits(values, group)
        for radius in range(max(part_thresholds.max(), 0) + 1):
            masks = [
                sum(1 << bit for bit in bits)
                for bits in combinations(range(len(group)), radius)
            ]
            rows = np.flatnonzero((part_thresholds >= radius) | (radius == 0))
            repeated_rows = np.repeat(rows, len(masks))
            yield pa.record_batch(
                {
                    "part": np.full(len(repeated_rows), part, np.int32),
                    "value": (
                        projected[rows, None]
                        ^ np.array(masks, np.uint64).view(np.int64)
                    ).ravel(),
                    "node": values[repeated_rows],
                    "asks": part_thresholds[repeated_rows] >= radius,
                    "answers": np.full(len(repeated_rows), radius == 0),
                }
            )


def _find_bucket_edges(bucketed: DataFrame, distance: int) -> DataFrame:
    """Return edges ``(a, b)`` spanning the pairs within ``distance``, for buckets small enough to compare in one pass."""

    def find_edges(
        probe_list: pa.ListScalar, indexed_list: pa.ListScalar
    ) -> np.ndarray:
        left = probe_list.values.to_numpy()
        right = indexed_list.values.to_numpy()
        distances = _hamming_distances(left, right)
        left_indices, right_indices = np.nonzero(
            (distances <= distance) & (distances > 0)
        )
        edges = np.stack([left[left_indices], right[right_indices]])
        return edges[:, spanning_forest(edges)] if len(left_indices) > 2 else edges

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = np.hstack(list(map(find_edges, batch["asks"], batch["answers"])))
            yield pa.record_batch({"a": edges.min(axis=0), "b": edges.max(axis=0)})

    node_lists = [
        collect_list(when(col(side), col("node"))).alias(side)
        for side in ("asks", "answers")
    ]
    buckets = (
        bucketed.repartition("bucket").groupBy("bucket").agg(*node_lists).drop("bucket")
    )
    has_pairs = (
        "size(asks) > 0 AND size(answers) > 0 AND (size(asks) > 1 OR asks != answers)"
    )
    return map_batches(
        buckets.filter(has_pairs), verify_candidates, "a bigint, b bigint"
    ).distinct()


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left[:, None] ^ right).view(np.uint64))


def _iter_fingerprint_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        values = batch["fingerprint"].to_numpy()
        yield from (
            values[start : start + _ROWS_PER_CHUNK]
            for start in range(0, len(values), _ROWS_PER_CHUNK)
        )


def _extract_bits(
    values: np.ndarray, bits: Sequence[int] = range(FINGERPRINT_BITS)
) -> np.ndarray:
    return values[:, None] >> np.array(bits) & 1


def _project_bits(values: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return (_extract_bits(values, bits) << np.arange(len(bits))).sum(axis=1)


def _split_bit_group(group: Sequence[int]) -> list[np.ndarray]:
    return np.array_split(group, math.ceil(len(group) / _SLICE_BITS))


def _partition_widths(partitions: int) -> list[int]:
    return [(FINGERPRINT_BITS + part) // partitions for part in range(partitions)]


def _hamming_ball_sizes(width: int, distance: int) -> np.ndarray:
    return np.cumsum(
        [math.comb(width, radius) for radius in range(distance + 1)], dtype=np.float64
    )
