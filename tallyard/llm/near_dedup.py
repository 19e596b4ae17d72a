"""Near-duplicate detection: similarity sketches, LSH banding, exact verification and connected components.

Identical texts are deduplicated into one node. Nodes whose sketches match in a band share a bucket, and the buckets
are resolved without enumerating all their pairs:

1. Each node is compared with the minimum node across its buckets. A bucket is resolved once all its members belong to
   one component, which this step achieves for most near-duplicate clusters.
2. The remaining buckets contain texts that are similar but may fall below the threshold, such as templated pages.
   Prefix filtering applies: two nodes can only match if they share one of their rarest shingles (Xiao et al.,
   "Efficient Similarity Joins for Near Duplicate Detection", 2008). Nodes that share a low-frequency shingle are
   compared directly.
3. Where even the rarest shingles are frequent, nodes are split into candidate groups connected by both prefix shingles
   and bands. Each group is compared block by block on all shingle hashes, across components only, and texts are
   fetched just to verify the edges that merge components.

Every pair of nodes that share a bucket is therefore connected, compared or provably below the threshold. Bucket sizes
and candidate counts are never capped.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tallyard.functions.columns import alias_columns
from tallyard.llm.batches import (
    SMALL_BATCH_CONF,
    to_list_array,
    map_batches,
    map_texts,
    encode_utf8,
)
from tallyard.llm.blocks import BLOCK_SIZE, connect, merged, tile_links
from tallyard.llm.expressions import empty_if_null, sha256
from tallyard.llm.screening import flag_candidate_rows
from tallyard.llm.sketching import (
    band_keys,
    intersection_sizes,
    shingle_hashes,
    shingle_set,
)
from tallyard.operators.graph import connected_components
from tallyard.operators.joins import enrich, has_hot_key, join_null_safe
from tallyard.session import materialize, session_settings

# Only shingles found in at most this many nodes are expanded into pairs, so the pair count is linear in text length.
_MAX_SMALL_BUCKET_SIZE = 8

# Number of shingles per block slot, used to weight each shingle set by its size.
_SHINGLES_PER_PLACE = 256

Numbers = TypeVar("Numbers", Column, np.ndarray)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings. Texts match if their shingle sets have a Jaccard similarity of at least ``percent``.

    With the default bands, the false negative rate is about three in a million at exactly 80% similarity, and two in a
    billion at 85%.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    band_size: int = 6

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_size) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("sizes must be positive, and percent between 1 and 100")


DEFAULT_SIMILARITY = SimilarityConfig()


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    *,
    key: str = "doc_id",
    text: str = "text"
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the minimum id in the connected component, and that document is kept. Every match is verified on
    the full shingle sets. Null texts and texts without words never match. Matching uses the text only: duplicate rows
    get the same result, and a null id is kept only if its component has no other id. Other columns are ignored, and
    empty input returns an empty result.
    """
    return _flag_duplicates(docs, similarity, key, text).drop("digest")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    *,
    key: str = "doc_id",
    text: str = "text"
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as kept, with all columns unchanged."""
    duplicates = materialize(
        _flag_duplicates(docs, similarity, key, text)
        .filter(~col("kept"))
        .select("doc_id", "digest")
    )
    rows = docs.select(
        struct("*").alias("row"),
        col(key).alias("doc_id"),
        sha256(empty_if_null(text)).alias("digest"),
    )
    flagged = flag_candidate_rows(rows, duplicates, "doc_id")
    false_positives = join_null_safe(
        flagged.filter("maybe"), duplicates, ["doc_id", "digest"], "anti"
    )
    return (
        flagged.filter("NOT maybe")
        .select("row.*")
        .union(false_positives.select("row.*"))
    )


def find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return a row per ``node`` and ``bucket`` for multi-node buckets, with the bucket's minimum node as ``pivot``.

    To avoid skew, hot buckets are never shuffled into one partition: their pivots, at most four per shuffle partition,
    are broadcast. All other rows are shuffled once.
    """
    members = nodes.select("node", explode("buckets").alias("bucket"))
    is_hot = has_hot_key(members, ["bucket"])
    hot_members = members.filter(is_hot)
    pivots = hot_members.groupBy("bucket").agg(F.min("node").alias("pivot"))

    min_node, max_node = (
        agg_func("node").over(Window.partitionBy("bucket"))
        for agg_func in (F.min, F.max)
    )
    cold_members = (
        members.filter(~is_hot)
        .withColumn("pivot", when(min_node < max_node, min_node))
        .dropna(subset="pivot")
    )
    return cold_members.unionByName(hot_members.join(broadcast(pivots), "bucket"))


def _flag_duplicates(
    docs: DataFrame, similarity: SimilarityConfig, key: str, text: str
) -> DataFrame:
    rows = docs.select(
        col(key).alias("doc_id"),
        sha256(empty_if_null(text)).alias("digest"),
        encode_utf8(text),
    )
    with session_settings(docs.sparkSession, SMALL_BATCH_CONF):
        sketches = materialize(_compute_lsh_buckets(rows, similarity))
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            first("buckets").alias("buckets"),
            count("*").alias("copies"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    with session_settings(docs.sparkSession, SMALL_BATCH_CONF):
        components = _find_components(rows, nodes, similarity)
    clustered = materialize(
        nodes.join(components, "node", "left")
        .filter("component IS NOT NULL OR copies > 1")
        .select("digest", "doc_id", coalesce("component", "node").alias("component"))
    )
    canonical_ids = materialize(
        clustered.groupBy("component").agg(F.min("doc_id").alias("first_id"))
    )
    canonical_by_digest = materialize(
        enrich(clustered, canonical_ids, ["component"], "inner").select(
            "digest", "first_id"
        )
    )
    component_id = coalesce("first_id", "doc_id")
    is_canonical = col("doc_id").eqNullSafe(component_id)
    labeled = enrich(sketches.drop("buckets"), canonical_by_digest, ["digest"])
    return labeled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
        "digest",
    )


def _find_components(
    rows: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of every ``node`` that shares a bucket with another node."""
    members = materialize(find_shared_buckets(nodes))
    texts = _get_node_texts(
        rows,
        materialize(
            nodes.join(members, "node", "semi").select("doc_id", "digest", "node")
        ),
    )

    min_pivots = (
        members.filter("node != pivot")
        .groupBy("node")
        .agg(F.min("pivot").alias("pivot"))
    )
    pivot_pairs = min_pivots.withColumns({"a": col("pivot"), "b": col("node")})
    labels = merged(
        texts.select("node", col("node").alias("component")),
        _links(pivot_pairs, texts, similarity),
    )

    unresolved = materialize(
        _filter_multi_component_buckets(
            materialize(members.drop("pivot").join(labels, "node"))
        )
    )
    if unresolved.isEmpty():
        return labels
    texts = materialize(
        texts.join(unresolved.select("node", "component").distinct(), "node")
    )
    shingle_sets = materialize(_build_shingle_sets(texts, similarity.shingle_words))
    percent = similarity.percent
    prefix_index, texts = materialize(
        _build_prefix_index(shingle_sets, percent)
    ), texts.drop("component")
    labels = merged(
        labels,
        _links(_find_small_bucket_candidates(prefix_index, percent), texts, similarity),
    )
    large_buckets = prefix_index.filter(col("holders") > _MAX_SMALL_BUCKET_SIZE)
    if large_buckets.isEmpty():
        return labels

    def is_similar(
        tile: pa.Table, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> np.ndarray:
        sizes = tile["size"].to_numpy()
        overlap = intersection_sizes(
            tile["shingles"].combine_chunks(), left_idx, right_idx
        )
        return _meets_jaccard_threshold(
            overlap, sizes[left_idx, None] + sizes[right_idx], percent
        )

    def find_edges(tiles: DataFrame) -> DataFrame:
        return _links(
            tile_links(tiles.join(shingle_sets.drop("component"), "node"), is_similar),
            texts,
            similarity,
        )

    return connect(
        _groups(unresolved, _find_candidate_groups(large_buckets, unresolved)),
        labels,
        find_edges,
        BLOCK_SIZE,
    )


def _compute_lsh_buckets(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    width = similarity.shingle_words
    bands = similarity.bands
    band_size = similarity.band_size

    def sketch_batch(texts: Sequence[bytes]) -> list[pa.Array]:
        shingle_sets = [shingle_hashes(text, width) for text in texts]
        return [
            pa.array(map(len, shingle_sets), pa.int64()),
            to_list_array(
                [band_keys(hashes, bands, band_size) for hashes in shingle_sets]
            ),
        ]

    return map_texts(
        rows, lambda: sketch_batch, "n_shingles bigint, buckets array<bigint>"
    )


def _get_node_texts(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the ``text`` of each ``node``. Identical texts are deduplicated map-side before a single shuffle."""
    unique_texts = (
        flag_candidate_rows(rows, nodes, "doc_id")
        .filter("maybe")
        .select("digest", "text")
        .dropDuplicates(["digest"])
    )
    return materialize(unique_texts.join(nodes, "digest").select("node", "text"))


def _links(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the component edges ``(a, b)`` of the ``(pivot, node)`` pairs that pass exact Jaccard verification."""
    width = similarity.shingle_words
    percent = similarity.percent

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(maxsize=8)(partial(shingle_set, width=width))

        def is_match(left_text: pa.BinaryScalar, right_text: pa.BinaryScalar) -> bool:
            left = get_shingles(left_text.as_py())
            right = get_shingles(right_text.as_py())
            overlap = len(left & right)
            return 100 * overlap >= percent * (len(left) + len(right) - overlap)

        for batch in batches:
            match_mask = pa.array(
                map(is_match, batch["pivot_text"], batch["text"]), pa.bool_()
            )
            yield batch.select(["a", "b"]).filter(match_mask)

    with_pivot_text = enrich(
        materialize(pairs), texts.toDF("pivot", "pivot_text"), ["pivot"], "inner"
    )
    return materialize(
        map_batches(
            with_pivot_text.join(texts, "node"), verify_pairs, "a bigint, b bigint"
        ).distinct()
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Filter materialized ``members`` to buckets that span several components, adding the minimum node as ``pivot``."""
    spans_components = F.min("component") != F.max("component")
    pivots = (
        members.groupBy("bucket")
        .agg(when(spans_components, F.min("node")).alias("pivot"))
        .dropna()
    )
    return enrich(members, materialize(pivots), ["bucket"], "inner")


def _build_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def shingle_batch(batch: Sequence[bytes]) -> list[pa.Array]:
        shingle_sets = [shingle_hashes(text, width).view(np.int64) for text in batch]
        return [
            pa.array(map(len, shingle_sets), pa.int64()),
            to_list_array(shingle_sets),
        ]

    return map_texts(
        texts, lambda: shingle_batch, "size bigint, shingles array<bigint>"
    )


def _build_prefix_index(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Index each node by its prefix: every shingle (``bucket``) that could be the rarest it shares with a match.

    ``most`` is an upper bound on that pair's overlap. It counts the node's shingles that are at least as frequent and
    also occur in another component.
    """
    postings = shingle_sets.select(
        "node", "component", "size", explode("shingles").alias("bucket")
    )
    shingle_stats = postings.groupBy("bucket").agg(
        when(F.min("component") != F.max("component"), count("*")).alias("holders"),
        F.min("size").alias("smallest"),
    )
    frequency_rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("holders"), desc("bucket"))
    )
    shared = enrich(
        postings, materialize(shingle_stats.dropna()), ["bucket"], "inner"
    ).withColumn("most", frequency_rank.cast("bigint"))
    return shared.filter(
        _meets_jaccard_threshold(
            col("most"), col("size") + greatest("smallest", "most"), percent
        )
    )


def _find_small_bucket_candidates(prefix_index: DataFrame, percent: int) -> DataFrame:
    """Return cross-component pairs that share a low-frequency shingle, pruned by the upper bound on their overlap."""
    posting = struct("node", "component", "size", "most")
    postings = prefix_index.filter(col("holders") <= _MAX_SMALL_BUCKET_SIZE).select(
        "bucket", posting
    )
    is_candidate = _meets_jaccard_threshold(
        least("x.most", "y.most"), col("x.size") + col("y.size"), percent
    )
    pairs = (
        postings.toDF("bucket", "x")
        .join(postings.toDF("bucket", "y"), "bucket")
        .filter("x.component < y.component")
    )
    pair_columns = {
        "pivot": "x.node",
        "node": "y.node",
        "a": "x.component",
        "b": "y.component",
    }
    return pairs.filter(is_candidate).select(*alias_columns(pair_columns)).distinct()


def _find_candidate_groups(large_buckets: DataFrame, waiting: DataFrame) -> DataFrame:
    """Return the ``size`` and ``family`` of every ``node`` that may match another component via a frequent shingle.

    ``family`` identifies a candidate group: nodes connected in both the shingle graph and the band graph. The graphs
    are mapped to even and odd node ids so that one connected components run covers both.
    """

    def build_star_edges(members: DataFrame, graph_id: int) -> DataFrame:
        return members.filter("pivot != node").select(
            *[2 * col(endpoint) + graph_id for endpoint in ("pivot", "node")]
        )

    by_shingle = _filter_multi_component_buckets(large_buckets)
    sizes = materialize(by_shingle.select("node", "size").distinct())
    by_band = _filter_multi_component_buckets(
        materialize(waiting.drop("pivot").join(sizes, "node", "semi"))
    )
    components = connected_components(
        materialize(
            build_star_edges(by_shingle, 0)
            .union(build_star_edges(by_band, 1))
            .toDF("a", "b")
            .distinct()
        )
    )
    group_id = when(
        count("*") == 2, xxhash64(F.min("component"), F.max("component"))
    ).alias("family")
    return (
        components.groupBy(shiftright("node", 1).alias("node"))
        .agg(group_id)
        .dropna()
        .join(sizes, "node")
    )


def _meets_jaccard_threshold(
    overlap: Numbers, size_sum: Numbers, percent: int
) -> Numbers:
    return 100 * overlap >= percent * (size_sum - overlap)


def _groups(waiting: DataFrame, candidate_groups: DataFrame) -> DataFrame:
    """Split buckets by candidate group, merging a group's buckets when their overlap makes a single bucket cheaper."""
    nodes = materialize(
        candidate_groups.select(
            "node", "family", ceil(col("size") / _SHINGLES_PER_PLACE).alias("weight")
        )
    )
    by_band = (
        waiting.select("bucket", "node")
        .join(nodes, "node")
        .withColumn("is_whole", lit(False))
    )
    layouts = materialize(
        by_band.unionByName(
            nodes.withColumn("is_whole", lit(True)), allowMissingColumns=True
        )
    )
    replicated_rows = F.sum("weight") * ceil(F.sum("weight") / BLOCK_SIZE)
    costs = layouts.groupBy("family", "is_whole", "bucket").agg(
        replicated_rows.alias("cost")
    )
    merge_savings = F.sum(when(col("is_whole"), -col("cost")).otherwise(col("cost")))
    best_layouts = materialize(
        costs.groupBy("family").agg((merge_savings >= 0).alias("is_whole"))
    )
    return enrich(layouts, best_layouts, ["family", "is_whole"], "semi").select(
        xxhash64("family", "bucket").alias("bucket"),
        "node",
        "weight",
        lit(True).alias("asks"),
        lit(True).alias("answers"),
    )
