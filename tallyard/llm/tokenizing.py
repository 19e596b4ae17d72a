"""Batch tokenization with the ``tokenizers`` library. Token ids are little-endian unsigned 32-bit integers."""

import os
from array import array
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tallyard.session import register_pickle_by_value

register_pickle_by_value(__name__)

_WORDS_PER_CALL = 32

# A plain word consists of Latin letters with optional trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = f"^(?P<letters>[{_LETTERS}]+)(?P<marks>[{_PUNCTUATION}]*)$"

TokenizeFunction = Callable[[pa.BinaryArray], Iterator[bytes]]
WordEncoder = Callable[[pa.StringArray], pa.ListArray]


def make_tokenizer_factory(
    definition: str, wordwise: bool
) -> Callable[[], TokenizeFunction]:
    """Return a factory that each task calls once to create its tokenize function.

    ``wordwise`` tokenizes only the distinct words in a batch and requires a tokenizer that drops whitespace. Its fast
    path is used only if it reproduces the library's token ids for every letter and punctuation mark it special-cases.
    """
    if not wordwise:
        return partial(_make_text_tokenizer, definition)
    words = [
        f"{letter}a{letter}{punctuation}"
        for letter in _LETTERS
        for punctuation in ("", _PUNCTUATION, *_PUNCTUATION)
    ]
    sample_texts = pa.array([b" Two words,\n\tthen  more. ", " ".join(words).encode()])
    for make_encoder in (_make_plain_word_encoder, _make_word_encoder):
        if list(_make_word_tokenizer(definition, make_encoder)(sample_texts)) == list(
            _make_text_tokenizer(definition)(sample_texts)
        ):
            return partial(_make_word_tokenizer, definition, make_encoder)
    raise ValueError("wordwise needs a tokenizer that drops white space")


def _load_tokenizer(definition: str) -> Tokenizer:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_text(tokenizer: Tokenizer, text: bytes) -> bytes:
    (encoding,) = tokenizer.encode_batch_fast(
        [text.decode(errors="replace")], add_special_tokens=False
    )
    return array("I", encoding.ids).tobytes()


def _encode_word_lines(tokenizer: Tokenizer, words: pa.StringArray) -> np.ndarray:
    """Encode words in batches, with a newline after each word, and return the concatenated token ids."""
    batches = pa.ListArray.from_arrays(
        [*range(0, len(words), _WORDS_PER_CALL), len(words)], words.cast(pa.binary())
    )
    batch_texts = pc.binary_join(batches, b"\n")
    return np.frombuffer(
        b"".join(_encode_text(tokenizer, text.as_py() + b"\n") for text in batch_texts),
        "<u4",
    )


def _make_text_tokenizer(definition: str) -> TokenizeFunction:
    tokenizer = _load_tokenizer(definition)
    return lambda texts: (_encode_text(tokenizer, text.as_py()) for text in texts)


def _make_word_tokenizer(
    definition: str, word_ids: Callable[[Tokenizer], WordEncoder]
) -> TokenizeFunction:
    encode_words = word_ids(_load_tokenizer(definition))

    def tokenize(texts: pa.BinaryArray) -> Iterator[bytes]:
        words = pc.ascii_split_whitespace(texts.cast(pa.string(), safe=False))
        text_offsets = words.offsets.to_pylist()
        words = words.values.dictionary_encode()
        pa.default_memory_pool().release_unused()
        encoded_words = encode_words(words.dictionary)
        word_indices = words.indices.to_numpy()
        ids = encoded_words.values.to_numpy()
        token_offsets = encoded_words.offsets.to_numpy()
        for start, end in pairwise(text_offsets):
            ends = token_offsets[1:].take(word_indices[start:end])
            lengths = ends - token_offsets.take(word_indices[start:end])
            shifts = (ends - lengths.cumsum()).repeat(lengths)
            yield ids.take(shifts + np.arange(len(shifts))).tobytes()

    return tokenize


def _make_word_encoder(tokenizer: Tokenizer) -> WordEncoder:
    """Build an encoder for arbitrary words that uses a newline token as the word delimiter."""
    tokenizer.add_special_tokens(["\n"])
    separator = tokenizer.token_to_id("\n")

    def encode_words(words: pa.StringArray) -> pa.ListArray:
        ids = _encode_word_lines(tokenizer, words)
        ends = np.flatnonzero(ids == separator)
        return pa.ListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), ids[ids != separator]
        )

    return encode_words


def _make_plain_word_encoder(tokenizer: Tokenizer) -> WordEncoder:
    """Build an encoder for uncased tokenizers with an end-of-word suffix; plain words skip normalizing and splitting."""
    fallback_encoder = _make_word_encoder(tokenizer)
    bare_tokenizer = Tokenizer(tokenizer.model)
    if not (suffix := getattr(bare_tokenizer.model, "end_of_word_suffix", None)):
        return fallback_encoder
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    bare_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), byte_level]
    )
    end_of_word_ids = np.array(
        [
            token_id
            for token, token_id in bare_tokenizer.get_vocab().items()
            if token.endswith(suffix)
        ]
    )

    def encode_words(words: pa.StringArray) -> pa.ListArray:
        letters, punctuation = pc.extract_regex(words, _PLAIN_WORD_PATTERN).flatten()
        prefixes = pc.utf8_lower(letters).dictionary_encode()
        remainders = pc.coalesce(punctuation, words).dictionary_encode()
        ids = _encode_word_lines(bare_tokenizer, prefixes.dictionary)
        ends = np.append(0, np.flatnonzero(np.isin(ids, end_of_word_ids)) + 1)
        if len(ends) != len(prefixes.dictionary) + 1:
            return fallback_encoder(words)
        empty_prefix_index = len(prefixes.dictionary)
        encoded_prefixes = pa.ListArray.from_arrays(np.append(ends, ends[-1]), ids)
        part_indices = np.stack(
            [
                prefixes.indices.fill_null(empty_prefix_index),
                remainders.indices.to_numpy() + empty_prefix_index + 1,
            ],
            axis=1,
        )
        encoded_parts = pa.concat_arrays(
            [encoded_prefixes, fallback_encoder(remainders.dictionary)]
        ).take(part_indices.ravel())
        return pa.ListArray.from_arrays(
            encoded_parts.offsets.to_numpy()[::2], encoded_parts.values
        )

    return encode_words
