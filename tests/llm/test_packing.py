import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyard.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_documents
from tallyard.llm.queries import packed_documents, packed_pieces, get_tokenizer_path
from tallyard.llm.tokenizing import make_tokenizer_factory
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    frame,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import collect_rows


def expected_token_ids(texts: dict, tokenizer_file: str = "word_bpe_49k.json") -> dict:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }


def validate_sequence_lengths(
    pieces: list[dict], expected: dict, capacity: int = 2048
) -> list[int]:
    """Assert that the pieces hold every expected token exactly once with no gaps, and return the sequence lengths."""
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids = expected[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            doc_lengths[piece["doc_id"]],
            len(token_ids),
        )
        expected_bytes = np.array(
            token_ids[piece["start"] : piece["start"] + piece["length"]], "<u4"
        ).tobytes()
        assert (
            piece["ids_crc32"] == zlib.crc32(expected_bytes)
            if "ids_crc32" in piece
            else piece["tokens"] == expected_bytes
        )
        doc_lengths[piece["doc_id"]] += piece["length"]
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in expected.items()
    }
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (
            piece["offset"] == sequence_lengths[piece["sequence_id"]]
            and piece["length"] > 0
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def test_every_placement_minimizes_sum_of_squares():
    rng, packer, level_counts = random.Random(0), SumOfSquaresPacker(30), Counter()
    for _ in range(2000):
        length = rng.randint(1, 30)
        candidates = [
            level_counts + Counter([level + length]) - Counter([level, 30])
            for level in {0, *level_counts}
            if level + length <= 30
        ]
        packer.place(length)
        level_counts = +Counter(dict(enumerate(packer.counts.tolist())))
        assert level_counts in candidates
        assert (packer.counts**2).sum() == min(
            sum(n * n for n in candidate.values()) for candidate in candidates
        )


def test_placement_minimizes_sum_of_squares_with_many_open_bins():
    rng = random.Random(1)
    packer = SumOfSquaresPacker(64)
    fill_levels = Counter()
    level_counts, one_hot = np.zeros(65, int), np.eye(65, dtype=int)
    for length in [
        *rng.choices(range(25, 51), k=14_000),
        *rng.choices(range(1, 30), k=3000),
    ]:
        candidates = {
            level: level_counts + one_hot[level + length] - one_hot[level]
            for level in range(65 - length)
        }
        costs = {
            level: (counts[1:-1] ** 2).sum()
            for level, counts in candidates.items()
            if level == 0 or level_counts[level] > 0
        }
        bin_id, offset = packer.place(length)
        assert offset == fill_levels[bin_id] and costs[offset] == min(costs.values())
        fill_levels[bin_id], level_counts = offset + length, candidates[offset]
    assert packer.counts.sum() > 5000


def test_packing_preserves_all_tokens_of_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a <|endoftext|>b ́ <|start oftext|> it's 12.5!",
        generate_text(1, 100_000),
        "ab" * 30_000,
    ]
    texts += [generate_text(i, 9 * i) for i in range(80)]
    validate_sequence_lengths(
        collect_rows(packed_pieces(make_documents_df(spark, texts))),
        expected_token_ids(dict(enumerate(texts))),
    )


def test_per_word_tokenization_matches_full_text_tokenization():
    rng = random.Random(2)
    tokenizer_json = Path(get_tokenizer_path("word_bpe_49k.json")).read_text("utf-8")
    fragments = [*"aBsßÉéÿİΣ×.,!?'7 \n\xa0", "\u0301", "the", "<|endoftext|>", " ", " "]
    texts = pa.array(
        [
            "".join(rng.choices(fragments, k=rng.randrange(30))).encode()
            for _ in range(3000)
        ]
        + [b"a\xffb."]
    )
    tokenize_by_word, tokenize_by_text = (
        make_tokenizer_factory(tokenizer_json, wordwise)() for wordwise in (True, False)
    )
    for batch in (texts, texts[-1:], pa.array([b""])):
        assert list(tokenize_by_word(batch)) == list(tokenize_by_text(batch))


def test_whitespace_preserving_tokenizer_requires_full_text_mode(spark):
    texts = [*EDGE_CASE_TEXTS, *[generate_text(i, i) for i in range(40)]]
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    pieces = pack_documents(
        make_documents_df(spark, texts), tokenizer_path, end_id=1, capacity=64
    ).coalesce(1)
    validate_sequence_lengths(
        collect_rows(pieces),
        expected_token_ids(dict(enumerate(texts)), "byte_bpe_50k.json"),
        capacity=64,
    )
    with pytest.raises(ValueError, match="drops white space"):
        pack_documents(
            make_documents_df(spark, texts), tokenizer_path, end_id=1, wordwise=True
        )


def test_assembles_padded_sequence_with_null_ids_duplicate_rows_and_conflicting_columns(
    spark,
):
    docs = frame(
        spark,
        [(None, "a"), (1, "b c"), (1, "b c"), (2, None)],
        "doc_id bigint, text string",
        partitions=1,
    )
    pieces = packed_pieces(add_conflicting_columns(docs, "tokens", "stream", "offset"))
    (sequence,) = assemble_sequences(pieces.union(pieces), pad_id=7).collect()
    token_ids = expected_token_ids({None: "a", 1: "b c", 2: None})
    assert (sequence.doc_ids, sequence.lengths) == ([None, 1, 1, 2], [2, 3, 3, 1])
    assert (
        np.frombuffer(sequence.tokens, "<u4").tolist()
        == token_ids[None] + 2 * token_ids[1] + token_ids[2] + [7] * 2039
    )


def test_empty_table(spark):
    assert packed_pieces(make_documents_df(spark, [])).isEmpty()
    assert assemble_sequences(packed_pieces(make_documents_df(spark, []))).isEmpty()


def test_sample_corpus_packs_with_little_padding_and_splits_only_oversized_documents(
    spark, sample_dir
):
    expected = expected_token_ids(
        {doc["doc_id"]: doc["text"] for doc in read_table_rows(sample_dir, "documents")}
    )
    pieces = collect_rows(packed_documents(spark, sample_dir))
    lengths = validate_sequence_lengths(pieces, expected)
    assert sum(lengths) >= 0.99 * 2048 * len(lengths)
    piece_counts = Counter(piece["doc_id"] for piece in pieces)
    assert all(
        piece_counts[doc_id] == 1
        for doc_id, token_ids in expected.items()
        if len(token_ids) <= 2048
    )
