import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyard.llm.batches import BoundedCache
from tallyard.llm.bpe import BpeCodec, decode_ids, encode_texts
from tallyard.llm.queries import document_tokens, get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    frame,
    generate_text,
    sha256,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def vocabulary():
    return get_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_file(vocabulary)


@pytest.fixture(scope="module")
def codec(vocabulary):
    return BpeCodec(Path(vocabulary).read_text("utf-8"))


def encode_with_reference(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        "<|endoftext|>",
        "<|endof",
        "'s",
        "'LL",
        " ",
        "  ",
        "\n",
        "\x85",
        "aaa",
        "12",
        "the",
    ]
)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        EDGE_CASE_FRAGMENTS | st.text(st.characters(codec="utf-8"), max_size=4)
    ).map("".join)
)
def test_encoding_matches_reference_for_arbitrary_text(codec, library, text):
    assert codec.encoder()(text).tolist() == encode_with_reference(library, text)


def test_encoding_matches_reference_for_new_unicode_letters(codec, library):
    text = "a࢏'sb \U00011de0'd"
    assert codec.encoder()(text).tolist() == encode_with_reference(library, text)


def test_heap_merge_matches_scan_merge(codec):
    rng = random.Random(0)
    for alphabet in ("ab", "etaoin", "=-.", "é😀0"):
        for length in (1, 2, 3, 17, 400):
            word = "".join(rng.choices(alphabet, k=length)).encode()
            assert codec.merge_by_heap(word) == codec.merge_by_scan(word)


def test_decoding_matches_reference_for_random_ids(codec, library):
    rng = random.Random(1)
    token_ids = [
        [
            rng.choice([rng.randrange(256), rng.randrange(50_257), 50_256])
            for _ in range(9)
        ]
        for _ in range(500)
    ]
    expected = library.decode_batch(token_ids, skip_special_tokens=False)
    assert (
        codec.decode(pa.array(token_ids, pa.list_(pa.int32()))).to_pylist() == expected
    )


def test_edge_case_and_long_texts_round_trip(spark, vocabulary, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|> b",
        generate_text(2, 300_000),
        "ab" * 100_000,
        " " * 5000 + "x",
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, "one")]
    docs = add_conflicting_columns(
        frame(spark, rows, "id bigint, body string"), "ids", "decoded", "doc_id", "text"
    )
    encoded = encode_texts(docs, vocabulary, key="id", text="body")
    assert_same_rows(
        encoded,
        [
            {"doc_id": i, "ids": encode_with_reference(library, text)}
            for i, text in rows
        ],
    )
    assert_same_rows(
        decode_ids(encoded, vocabulary),
        [{"doc_id": i, "text": text or ""} for i, text in rows],
    )


def test_decoding_skips_null_and_unknown_ids(spark, vocabulary):
    encoded = frame(
        spark,
        [(1, None), (2, [64, None, -5, 99_999, 65])],
        "doc_id int, ids array<int>",
        partitions=1,
    )
    assert dict(decode_ids(encoded, vocabulary).collect()) == {1: "", 2: "ab"}


def test_decoding_handles_duplicates_conflicting_columns_and_empty_input(
    spark, vocabulary, library
):
    encoded = frame(
        spark,
        [(None, encode_with_reference(library, "twice"))] * 2,
        "doc_id bigint, ids array<int>",
    )
    assert (
        decode_ids(add_conflicting_columns(encoded, "text"), vocabulary).collect()
        == [(None, "twice")] * 2
    )
    assert decode_ids(encoded.limit(0), vocabulary).collect() == []


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="not plain byte-level"):
        encode_texts(
            make_documents_df(spark, []), get_tokenizer_path("word_bpe_49k.json")
        )


def test_cache_returns_correct_values_at_capacity():
    cache = BoundedCache(str.upper, capacity=2)
    assert ([cache[word] for word in "abcdc"], len(cache)) == (list("ABCDC"), 2)


def test_empty_table(spark, vocabulary):
    assert encode_texts(make_documents_df(spark, []), vocabulary).isEmpty()


def test_sample_corpus_matches_reference(spark, sample_dir, library):
    def build_expected_row(doc: dict) -> dict:
        ids = encode_with_reference(library, doc["text"])
        digests = {
            "ids_sha256": sha256(",".join(map(str, ids))),
            "decoded_sha256": sha256(library.decode(ids, False)),
        }
        return {"doc_id": doc["doc_id"], "n_tokens": len(ids), **digests}

    assert_same_rows(
        document_tokens(spark, sample_dir),
        list(map(build_expected_row, read_table_rows(sample_dir, "documents"))),
    )
