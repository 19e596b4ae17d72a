"""Exact deduplication that avoids shuffling very frequent texts (heavy hitters).

Misra-Gries summaries find candidate heavy hitters and an exact count verifies them. Their canonical ids, at most
``counters`` rows, are broadcast, so their duplicates are resolved map-side. Only the remaining digests are shuffled.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. Null text is
treated as empty. The smallest id in each group is kept; a null id is kept only if the group has no non-null id.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    floor,
    lit,
    lower,
    monotonically_increasing_id,
    nth_value,
    regexp_replace,
    struct,
    xxhash64,
)

from tallyard.functions.columns import ColumnOrName
from tallyard.llm.expressions import empty_if_null, sha256
from tallyard.llm.screening import flag_candidate_rows
from tallyard.operators.joins import enrich
from tallyard.session import materialize

DEFAULT_NUM_COUNTERS = 1024

# Matches any whitespace run except a single space, which needs no replacement. Java's \s is [\x20\x09-\x0D].
_IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s+|(?<! ))"

# Each summary covers this many rows per counter, which bounds the memory needed to build it.
_ROWS_PER_COUNTER = 64


def find_exact_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the hex ``text_sha256`` for each input row.

    Identical rows each count towards ``group_size`` and get the same result. Other input columns are ignored, and
    empty input yields an empty result.
    """
    digests = _materialize_digests(docs, key, text)
    joined = digests.join(
        broadcast(find_heavy_hitters(digests, counters)), "digest", "left"
    )
    frequent_rows = joined.filter(col("group_size").isNotNull())
    infrequent_rows = joined.filter(col("group_size").isNull()).select(
        "digest", "doc_id"
    )
    duplicate_groups = materialize(
        _groups(infrequent_rows).filter(col("group_size") > 1)
    )

    keep_id = coalesce("keep_id", "doc_id")
    return frequent_rows.unionByName(
        infrequent_rows.join(duplicate_groups, "digest", "left")
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        col("doc_id").eqNullSafe(keep_id).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Keep exactly one row per normalised text, even if that row is itself duplicated, with all columns unchanged.

    Digests are shuffled first. Only the rows that may have a duplicate digest are then rehashed and shuffled.
    """
    raw_hash = xxhash64(empty_if_null(text)).alias("spelling")
    digests = _materialize_digests(docs, key, text, raw_hash)
    heavy_hitters = broadcast(find_heavy_hitters(digests, counters))
    variant_counts = materialize(digests.groupBy("digest", "spelling").count())
    duplicates = materialize(
        variant_counts.groupBy("digest")
        .agg(F.sum("count").alias("rows"))
        .filter("rows > 1")
    )

    rows = docs.select(struct("*").alias("row"), col(key).alias("doc_id"), raw_hash)
    flagged = flag_candidate_rows(
        rows, enrich(variant_counts, duplicates, ["digest"], "semi"), "spelling"
    )
    candidates = flagged.filter("maybe").select(
        "row", "doc_id", _normalized_digest(col("row")[text])
    )
    rows_to_rank = candidates.join(heavy_hitters, "digest", "left").filter(
        "keep_id IS NULL OR keep_id = doc_id"
    )
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(asc_nulls_last("doc_id"))
    )
    deduplicated = rows_to_rank.withColumn("place", row_number).filter("place = 1")
    return (
        flagged.filter("NOT maybe").select("row.*").union(deduplicated.select("row.*"))
    )


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return the exact ``keep_id`` and ``group_size`` of duplicate digests in over ``1 / (counters + 1)`` of rows."""
    # A 64-bit hash is enough for candidate generation: collisions can only increase a digest's weight.
    hashed = digests.withColumn("hash", xxhash64("digest"))
    candidates = hashed.join(
        broadcast(misra_gries(hashed, "hash", counters)), "hash", "semi"
    )
    return materialize(
        _groups(candidates).filter(
            col("group_size") > max(1, digests.count() // (counters + 1))
        )
    )


def misra_gries(df: DataFrame, column: str, counters: int) -> DataFrame:
    """Return at most ``counters`` values of a column, each with a ``weight`` that is a lower bound on its count.

    For n rows, counts are underestimated by at most ``n / (counters + 1)``, so every more frequent value is included.
    Chunks of rows are summarised independently and then merged (Agarwal et al., "Mergeable Summaries", 2012).
    """
    if counters < 1:
        raise ValueError("counters must be at least 1")
    chunk_id = floor(monotonically_increasing_id() / (counters * _ROWS_PER_COUNTER))
    # Counting and decrementing share this single shuffle. Chunk size is independent of the values, which avoids skew.
    chunks = df.select(chunk_id.alias("chunk"), col(column).alias("value")).repartition(
        "chunk"
    )
    summaries = _decrement_counters(
        chunks.groupBy("chunk", "value").agg(count("*").alias("weight")),
        counters,
        "chunk",
    )
    merged = summaries.groupBy("value").agg(F.sum("weight").alias("weight"))
    top_values = merged.orderBy(desc("weight"), "value").limit(counters + 1)
    return _decrement_counters(top_values, counters).select(
        col("value").alias(column), "weight"
    )


def _decrement_counters(
    weights: DataFrame, counters: int, *partition_cols: str
) -> DataFrame:
    """Decrement all weights in each summary equally, so that at most ``counters`` remain positive."""
    full_frame = Window.unboundedPreceding, Window.unboundedFollowing
    weight_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(desc("weight"))
        .rowsBetween(*full_frame)
    )
    decrement = coalesce(nth_value("weight", counters + 1).over(weight_window), lit(0))
    return weights.withColumn("weight", col("weight") - decrement).filter("weight > 0")


def _normalized_digest(text: ColumnOrName) -> Column:
    return sha256(
        regexp_replace(empty_if_null(text), _IRREGULAR_WHITESPACE_PATTERN, " ")
    ).alias("digest")


def _materialize_digests(
    docs: DataFrame, key: str, text: str, *extra_cols: Column
) -> DataFrame:
    return materialize(
        docs.select(col(key).alias("doc_id"), _normalized_digest(text), *extra_cols)
    )


def _groups(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
