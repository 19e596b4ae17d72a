"""Online bin packing of tokenized documents into fixed-length sequences, using the sum-of-squares algorithm.

A histogram counts the partially filled sequences at each fill level. Each document is assigned to the level that
minimizes the sum of the squared counts (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006), which
keeps gaps of every size available. Each input partition is packed independently, so neither texts nor tokens are
shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyard.llm.batches import map_batches, iter_batch_slices, encode_utf8
from tallyard.llm.tokenizing import make_tokenizer_factory
from tallyard.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Tokens are stored as little-endian unsigned 32-bit integers.
TOKEN_BYTES = 4

_PIECE_SCHEMA = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, tokens binary"
_PIECES_PER_BATCH = 512
SLICE_BYTES = 32 << 20


class SumOfSquaresPacker:
    """Tracks one partition's partially filled sequences. Only their ids are stored, so any number can be open."""

    def __init__(self, capacity: int, first_sequence_id: int = 0):
        self.counts = np.zeros(capacity + 1, np.int64)
        self._windows: dict[int, list[int]] = defaultdict(list)
        self._capacity = capacity
        self._numbers = count(first_sequence_id)

    def best_level(self, length: int) -> int:
        """Return the best fill level for a chunk, or 0 to open a new sequence. Ties go to the highest level."""
        source_counts = self.counts[: len(self.counts) - length]
        target_counts = self.counts[length:]
        added_cost = 2 * target_counts + 1
        added_cost[-1] = 0
        cost_delta = np.where(
            source_counts > 0,
            added_cost - (2 * source_counts - 1),
            np.iinfo(np.int64).max,
        )
        cost_delta[0] = added_cost[0]
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def smallest_gap(self, min_size: int) -> int:
        """Return the smallest gap of at least ``min_size`` in an open sequence, or the full capacity if none exists."""
        gaps = np.flatnonzero(self.counts[::-1][min_size:])
        return min_size + int(gaps[0]) if len(gaps) else self._capacity

    def place(self, length: int) -> tuple[int, int]:
        """Permanently assign a chunk to a sequence at the best fill level, and return the sequence id and offset."""
        level = self.best_level(length)
        sequence_id = self._windows[level].pop() if level else next(self._numbers)
        self.counts[level] -= bool(level)
        if level + length < self._capacity:
            self._windows[level + length].append(sequence_id)
            self.counts[level + length] += 1
        return sequence_id, level


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    capacity: int = 2048,
    min_cut: int = 64,
    wordwise: bool = False,
    slice_bytes: int = SLICE_BYTES,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and pack the tokens into sequences, returning one row per chunk.

    Each chunk has a ``doc_id``, a ``start`` within the document's ``doc_tokens`` tokens, a ``length``, an ``offset`` in
    the sequence ``sequence_id``, and its ``tokens``. Every token belongs to exactly one chunk. Sequence ids are unique
    but not consecutive, and depend on the input partitioning.

    A document is split only while its remaining tokens exceed ``capacity``. Each split fills the smallest open gap of
    at least ``min_cut`` tokens, or a whole sequence if there is none. All chunks are then placed by the same algorithm.
    ``wordwise``, for tokenizers that discard whitespace, tokenizes each distinct word once per ``slice_bytes`` of text.
    Smaller slices use less memory but take longer, and do not affect the output.

    A null or empty text produces only ``end_id``. Duplicate rows and null ids are packed like any other row, other
    columns are ignored, and empty input returns an empty result.
    """
    if min(capacity, min_cut) < 1:
        raise ValueError("capacity and min_cut must be positive")
    load_tokenizer = make_tokenizer_factory(
        Path(tokenizer_file).read_text("utf-8"), wordwise
    )
    # Sort within partitions so that packing is deterministic across task retries.
    texts = docs.select(
        col(key).alias("doc_id"),
        encode_utf8(text),
        spark_partition_id().alias("stream"),
    )
    texts = texts.sortWithinPartitions("doc_id", "text")
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_PIECE_SCHEMA)])
    row_type = pa.struct(to_arrow_schema(schema))
    eos_bytes = end_id.to_bytes(TOKEN_BYTES, "little")

    def iter_chunks(
        batches: Iterable[pa.RecordBatch], packer: SumOfSquaresPacker
    ) -> Iterator[tuple]:
        tokenize = load_tokenizer()
        for batch in iter_batch_slices(batches, slice_bytes):
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), tokenize(batch["text"]), strict=True
            ):
                tokens = token_ids + eos_bytes
                start = 0
                n_tokens = len(token_ids) // TOKEN_BYTES + 1
                while start < n_tokens:
                    length = (
                        n_tokens - start
                        if n_tokens - start <= capacity
                        else packer.smallest_gap(min_cut)
                    )
                    chunk_tokens = tokens[
                        start * TOKEN_BYTES : (start + length) * TOKEN_BYTES
                    ]
                    yield doc_id, start, length, n_tokens, *packer.place(
                        length
                    ), chunk_tokens
                    start += length

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        rows = iter_chunks(
            chain([first_batch], batches),
            SumOfSquaresPacker(capacity, first_batch["stream"][0].as_py() << 32),
        )
        while batch_rows := list(islice(rows, _PIECES_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, row_type))

    return map_batches(texts, pack_partition, schema)


def assemble_sequences(
    chunks: DataFrame, *, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``tokens`` and its chunks' ``doc_ids`` and ``lengths``.

    Chunks are deduplicated. Null ids pass through, other columns are ignored, and empty input returns an empty result.
    """
    sorted_chunks = array_distinct(
        sort_array(collect_list(struct("offset", "doc_id", "length", "tokens")))
    )
    concatenated = aggregate(
        "pieces.tokens", lit(b""), lambda acc, tokens: concat(acc, tokens)
    )
    padded = rpad(
        concatenated,
        capacity * TOKEN_BYTES,
        lit(pad_id.to_bytes(TOKEN_BYTES, "little")),
    )
    columns = {
        "tokens": padded,
        "doc_ids": col("pieces.doc_id"),
        "lengths": col("pieces.length"),
    }
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .withColumns(columns)
        .drop("pieces")
    )
