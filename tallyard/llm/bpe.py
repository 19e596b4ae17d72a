"""Byte-level BPE encoding and decoding using the vocabulary in a ``tokenizer.json`` file.

A word's tokens and the merge ranks of adjacent pairs are stored in contiguous arrays. Each step scans for the lowest
rank, merges that pair and updates the neighbouring ranks. Scanning takes quadratic time, so long words, which are rare,
use a heap instead and produce the same result.
"""

import heapq
import json
import unicodedata
from array import array
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Regex, pre_tokenizers

from tallyard.llm.batches import (
    BoundedCache,
    TextFunction,
    to_list_array,
    map_texts,
    encode_utf8,
)
from tallyard.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Pre-tokenization regex that byte-level tokenizers use to split text into words.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

SHORT_WORD_BYTES = 256

_NO_MERGE = 2**31 - 1


class BpeCodec:
    """Encodes and decodes individual texts. Rejects tokenizer configs that are not plain byte-level BPE."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _require_plain_byte_bpe(config)
        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self._byte_ids = [vocab[char] for char in alphabet]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged_ids = [vocab[left + right] for left, right in merges]
        self._added_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added_ids, key=len, reverse=True)
        self._added = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._word = regex.compile(WORD_PATTERN)

        byte_decoder = str.maketrans(alphabet, bytes(range(256)).decode("latin-1"))
        id_to_bytes = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added_ids.items()
        }
        # Unknown token IDs map to the empty last entry.
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )

    def encoder(self) -> Callable[[str], np.ndarray]:
        """Return a function that encodes text to token IDs, caching the merge results per word."""
        get_packed_ids = BoundedCache(self._packed_ids).__getitem__

        def encode(text: str) -> np.ndarray:
            buffers = []
            for i, part in enumerate(self._added.split(text)):
                buffers += (
                    [array("i", [self._added_ids[part]])]
                    if i % 2
                    else map(get_packed_ids, self._words(part))
                )
            return np.frombuffer(b"".join(buffers), np.int32)

        return encode

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token IDs to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        token_bytes = self._spellings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = np.cumsum(
            [0, *id_lists.value_lengths().fill_null(0).to_numpy()], dtype=np.int32
        )
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def merge_by_scan(self, word: bytes) -> list[int]:
        """Encode a short word using linear scans. ``ranks[i]`` is the merge rank of ``(tokens[i], tokens[i + 1])``."""
        get_rank = self._ranks.get
        tokens = [self._byte_ids[byte] for byte in word]
        ranks = [get_rank(pair, _NO_MERGE) for pair in pairwise(tokens)]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            pos = ranks.index(min_rank)
            tokens[pos] = merged_id = self._merged_ids[min_rank]
            del tokens[pos + 1], ranks[pos]
            if pos > 0:
                ranks[pos - 1] = get_rank((tokens[pos - 1], merged_id), _NO_MERGE)
            if pos < len(ranks):
                ranks[pos] = get_rank((merged_id, tokens[pos + 1]), _NO_MERGE)
        return tokens

    def merge_by_heap(self, word: bytes) -> list[int]:
        """Return the same token IDs as :meth:`merge_by_scan` in ``O(n log n)`` time.

        Tokens form a doubly linked list, and stale heap entries are skipped.
        """
        tokens = [None, *[self._byte_ids[byte] for byte in word], None]
        prev_pos = array("i", range(-1, len(tokens)))
        next_pos = array("i", range(1, len(tokens) + 1))
        heap = sorted(
            (self._ranks[pair], pos)
            for pos, pair in enumerate(pairwise(tokens))
            if pair in self._ranks
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if self._ranks.get((tokens[pos], tokens[right])) == rank:
                tokens[pos], tokens[right] = self._merged_ids[rank], None
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                for left in (prev_pos[pos], pos):
                    if (pair := (tokens[left], tokens[next_pos[left]])) in self._ranks:
                        heapq.heappush(heap, (self._ranks[pair], left))
        return [token for token in tokens if token is not None]

    def _packed_ids(self, word: str) -> bytes:
        word_bytes = word.encode()
        merge = (
            self.merge_by_scan
            if len(word_bytes) <= SHORT_WORD_BYTES
            else self.merge_by_heap
        )
        return array("i", merge(word_bytes)).tobytes()

    def _words(self, text: str) -> list[str]:
        if text.isascii() or "Cn" not in map(unicodedata.category, set(text)):
            return self._word.findall(text)
        # Regex engines disagree on new Unicode characters, so fall back to the slower one used to train the vocabulary.
        return [
            word
            for word, _ in pre_tokenizers.Split(
                Regex(WORD_PATTERN), "isolated"
            ).pre_tokenize_str(text)
        ]


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    key: str = "doc_id",
    text: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, the token ``ids`` and, if ``round_trip`` is set, the ``decoded`` text.

    No tokens are truncated, padded or added, but special tokens that appear in the text map to their own IDs. Null and
    empty texts produce empty lists. Null keys and duplicate rows are preserved, other columns are ignored, and empty
    input produces an empty result. The tokenizer file is read on the driver and serialized with the tasks. No shuffle
    is required.
    """
    tokenizer_json = _read_tokenizer_definition(tokenizer_path)

    def build_batch_encoder() -> TextFunction:
        codec = BpeCodec(tokenizer_json)
        encode = codec.encoder()

        def encode_batch(texts: Sequence[bytes]) -> list[pa.Array]:
            ids = to_list_array(
                [encode(text_bytes.decode(errors="replace")) for text_bytes in texts]
            )
            return [ids, codec.decode(ids)] if round_trip else [ids]

        return encode_batch

    output_ddl = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return map_texts(
        docs.select(col(key).alias("doc_id"), encode_utf8(text)),
        build_batch_encoder,
        output_ddl,
    )


def decode_ids(
    encoded_df: DataFrame, tokenizer_path: str, *, key: str = "doc_id", ids: str = "ids"
) -> DataFrame:
    """Decode each row's token IDs, including special tokens, and return ``doc_id`` and ``text``.

    Null lists, null IDs and unknown IDs decode to empty strings. Invalid UTF-8 is replaced with U+FFFD. Duplicate rows
    are preserved, other columns are ignored, and empty input produces an empty result.
    """
    tokenizer_json = _read_tokenizer_definition(tokenizer_path)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BpeCodec(tokenizer_json)
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}
            )

    ids_df = encoded_df.select(col(key).alias("doc_id"), col(ids).alias("ids"))
    return ids_df.mapInArrow(
        decode_partition,
        StructType([ids_df.schema["doc_id"], StructField("text", StringType())]),
    )


def _read_tokenizer_definition(tokenizer_path: str) -> str:
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    _require_plain_byte_bpe(json.loads(tokenizer_json))
    return tokenizer_json


def _require_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_settings = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *[
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ],
        *[
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ],
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_settings)
    ):
        raise ValueError("the tokenizer is not plain byte-level BPE")


def _byte_alphabet() -> str:
    """Return the byte-to-Unicode alphabet. Visible bytes map to themselves and the rest to code points from U+0100."""
    substitutes = map(chr, range(256, 512))
    return "".join(
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(substitutes)
        for byte in range(256)
    )
