"""Partition a corpus into contiguous shards, minimizing the size of the largest shard.

Documents are sorted by their group's digest, which gives a deterministic shuffle and makes identical texts adjacent.
A binary search finds the smallest capacity at which a greedy pass fits within the requested number of shards, and
that pass determines the split points.

The search only needs group boundaries near potential split points. It first samples groups at evenly spaced offsets
and assumes the ranges between them can be split anywhere, which gives a lower bound on the capacity. Spark then
probes the ranges containing split points until every split is on a group boundary: that capacity is the exact optimum.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, get, lit, octet_length, pmod

from tallyard.llm.expressions import (
    binary_search_floor,
    long_array,
    empty_if_null,
    sha256,
)
from tallyard.operators.ordering import SortedBlocks
from tallyard.session import materialize

# Bytes of overhead per document in a shard, used by the length prefix.
RECORD_OVERHEAD = 8

ByteRange = tuple[int, int]


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    key: str = "doc_id",
    text: str = "text",
    group: str | None = None,
    probes: int = 1024,
) -> DataFrame:
    """Build a manifest with one row per input row: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Rows with the same ``group`` value (the text by default) share a shard. A group that exceeds the capacity gets its
    own shard, and the rest are still balanced. With fewer groups than shards, the trailing shards are empty. Slots
    are zero-based within each shard. Each probing pass collects at most ``probes`` groups per shard.

    A null text or group is treated as empty. Duplicate rows and rows with a null id each get their own slot. Other
    input columns are ignored, and empty input produces an empty manifest.
    """
    if num_shards < 1 or probes < 2:
        raise ValueError("there must be at least one shard and two probes")
    entries = docs.select(
        col(key).alias("doc_id"),
        (octet_length(empty_if_null(text)).cast("bigint") + RECORD_OVERHEAD).alias(
            "size"
        ),
        crc32(empty_if_null(text).cast("binary")).alias("text_crc32"),
        sha256(empty_if_null(col(group or text).cast("string"))).alias("digest"),
    )
    with_offsets = _with_cumulative_offsets(materialize(entries))
    boundaries = _GroupBoundaries(with_offsets, probes)
    shard_starts = boundaries.minimax_starts(num_shards)

    first_rows = long_array([boundaries.rows_before[start] for start in shard_starts])
    assigned = with_offsets.withColumn(
        "shard", binary_search_floor(shard_starts, col("start"))
    )
    slot = col("row") - get(first_rows, col("shard"))
    return assigned.select("doc_id", "size", "text_crc32", "shard", slot.alias("slot"))


def write_shards(
    docs: DataFrame,
    manifest: DataFrame,
    path: str,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> None:
    """Write ``slot``, ``doc_id`` and ``text`` to a new Parquet directory, partitioned by shard and sorted by slot.

    Each manifest row is written once, so a duplicate document appears in each of its slots. Null text is written as an
    empty string and null ids are preserved. Other columns are ignored. Empty input produces a directory with no shards.
    """
    texts = docs.select(
        col(key).alias("id"), empty_if_null(text).alias("text")
    ).distinct()
    join_condition = col("doc_id").eqNullSafe(col("id")) & (
        col("text_crc32") == crc32(col("text").cast("binary"))
    )
    records = materialize(
        manifest.join(texts, join_condition).select("shard", "slot", "doc_id", "text")
    )
    sorted_records = records.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_records.write.partitionBy("shard").parquet(path)


def _with_cumulative_offsets(entries: DataFrame) -> DataFrame:
    """Add each row's byte offset (``start``) and row offset (``row``). A large group spans multiple tasks."""
    blocks = SortedBlocks.of(entries, by=(), order=("digest", "doc_id"))
    blocks = blocks.with_sums(col("size"), "start", "bytes").with_sums(
        lit(1), "row", "rows"
    )
    return materialize(blocks.frame.drop("bytes", "rows"))


class _GroupBoundaries:
    """The group boundaries discovered so far, as byte offsets."""

    def __init__(self, entries: DataFrame, probes: int):
        extents = entries.groupBy("digest").agg(
            F.min("start").alias("start"),
            F.sum("size").alias("bytes"),
            F.min("row").alias("row"),
            count("*").alias("rows"),
        )
        self._groups = materialize(extents.drop("digest"))
        self._probes = probes
        self._total = self._groups.agg(F.sum("bytes")).first()[0] or 0
        self._positions = [0, self._total]
        self._indivisible: set[ByteRange] = set()
        self.rows_before = {0: 0}

    def minimax_starts(self, num_shards: int) -> list[int]:
        """Return the shard start offsets for the smallest feasible capacity."""
        if not self._total:
            return [0]

        def is_feasible(capacity: int) -> bool:
            return self._greedy_cuts(capacity, num_shards)[-1] == self._total

        ranges_to_probe = {(0, self._total)}
        while ranges_to_probe:
            self._probe(sorted(ranges_to_probe))
            capacity = bisect_left(range(self._total + 1), True, key=is_feasible)
            split_points = self._greedy_cuts(capacity, num_shards)
            unverified_ends = [
                end
                for start, end in pairwise(split_points)
                if not self._holds(start, end, capacity)
            ]
            ranges_to_probe = {self._stretch_at(end - 1) for end in unverified_ends}
        return split_points[:-1]

    def _greedy_cuts(self, capacity: int, num_shards: int) -> list[int]:
        """Choose split points greedily using the known boundaries, with at least one group per shard."""
        split_points = [0]
        while len(split_points) <= num_shards and split_points[-1] < self._total:
            end = min(split_points[-1] + capacity, self._total)
            if (
                end < self._total
                and (byte_range := self._stretch_at(end)) in self._indivisible
            ):
                end = byte_range[0]
            split_points.append(max(end, self._stretch_at(split_points[-1])[1]))
        return split_points

    def _holds(self, start: int, end: int, capacity: int) -> bool:
        """Check that a shard ends at a known boundary and either fits the capacity or is a single group."""
        at_boundary = end == self._total or end in self.rows_before
        return at_boundary and (
            end - start <= capacity or (start, end) in self._indivisible
        )

    def _stretch_at(self, offset: int) -> ByteRange:
        next_index = bisect_right(self._positions, offset)
        return self._positions[next_index - 1], self._positions[next_index]

    def _probe(self, byte_ranges: Sequence[ByteRange]) -> None:
        """Look up the groups at evenly spaced offsets in each byte range."""
        lows, highs = zip(*byte_ranges, strict=True)
        strides = [-((low - high) // self._probes) for low, high in byte_ranges]
        start = col("start")
        low, high, stride = (
            get(long_array(values), col("stretch")) for values in (lows, highs, strides)
        )
        contains_probe = (
            (start >= low) & (start < high) & (pmod(low - start, stride) < col("bytes"))
        )
        for group in (
            self._groups.withColumn("stretch", binary_search_floor(lows, start))
            .filter(contains_probe)
            .collect()
        ):
            end = group.start + group.bytes
            self._indivisible.add((group.start, end))
            self.rows_before |= {group.start: group.row, end: group.row + group.rows}
        self._positions = sorted({*self.rows_before, self._total})
