"""Near-duplicate detection with SimHash (Charikar, STOC 2002): similar texts' fingerprints differ in few bits.

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, however often they occur.
"""

from collections.abc import Sequence
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lower, lpad
from xxhash import xxh64_intdigest

from tallyard.llm.batches import SMALL_BATCH_CONF, map_texts, encode_utf8
from tallyard.llm.pigeonhole import FINGERPRINT_BITS, find_hamming_components
from tallyard.operators.joins import enrich
from tallyard.session import materialize, session_settings, register_pickle_by_value

register_pickle_by_value(__name__)

# Matches the seed of Spark's xxhash64, so shingle hashes can be verified in SQL.
_SEED = 42


def find_simhash_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    distance: int = 4,
    partitions: int | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` and ``kept`` for each input row.

    Fingerprints are connected if their Hamming distance is at most ``distance``; no such pair is missed.
    ``component_id`` is the smallest id in the connected component, and that document is kept. Text that is null or has
    no words gets fingerprint zero and is matched like any other. Duplicate rows get the same result, and a null id is
    kept only if its component has no other id. Other columns are ignored, and empty input produces an empty result.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def compute_fingerprints(texts: Sequence[bytes]) -> list[pa.Array]:
        return [
            pa.array(
                [compute_simhash(doc_text, shingle_words) for doc_text in texts],
                pa.int64(),
            )
        ]

    with session_settings(docs.sparkSession, SMALL_BATCH_CONF):
        texts = docs.select(col(key).alias("doc_id"), encode_utf8(text))
        fingerprinted = materialize(
            map_texts(texts, lambda: compute_fingerprints, "fingerprint bigint")
        )
        distinct_fingerprints = fingerprinted.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        )
        nodes = materialize(distinct_fingerprints)
        components = find_hamming_components(
            nodes.select("fingerprint"), distance, partitions
        )

    with_components = nodes.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    duplicates = with_components.filter("component IS NOT NULL OR copies > 1")
    duplicates = materialize(
        duplicates.withColumn("component", coalesce("component", "fingerprint"))
    )
    min_ids = materialize(
        duplicates.groupBy("component").agg(F.min("doc_id").alias("first_id"))
    )
    canonical_ids = materialize(
        enrich(duplicates, min_ids, ["component"], "inner").select(
            "fingerprint", "first_id"
        )
    )
    component_id = coalesce("first_id", "doc_id")
    return enrich(fingerprinted, canonical_ids, ["fingerprint"]).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), FINGERPRINT_BITS // 4, "0")).alias(
            "fingerprint"
        ),
        component_id.alias("component_id"),
        col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def compute_simhash(text: bytes, width: int) -> int:
    """Return a signed integer with the bits set in more than half of the text's shingle hashes, counting duplicates.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words is a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *[islice(words, offset, None) for offset in range(min(width, len(words)))],
        strict=False,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )
