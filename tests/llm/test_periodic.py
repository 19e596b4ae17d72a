import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.llm.periodic import (
    RunRule,
    find_runs,
    find_minimizers,
    find_periodic_runs,
    summarize_runs,
)
from tallyard.llm.queries import document_runs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    frame,
    generate_text,
    sha256,
    read_table_rows,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def brute_force_runs(
    words: list, rule: RunRule = RunRule()
) -> list[tuple[int, int, int]]:
    """Find periodic runs by scanning every candidate period and discarding runs that also have a shorter one."""
    runs = []
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    for period in range(1, len(words) // rule.min_repeats + 1):
        breaks = np.array(
            [
                -1,
                *np.flatnonzero(word_ids[:-period] != word_ids[period:]).tolist(),
                len(words) - period,
            ]
        )
        for i in np.flatnonzero(
            np.diff(breaks) - 1 + period
            >= max(rule.min_words, rule.min_repeats * period)
        ):
            start = int(breaks[i]) + 1
            run = words[start : breaks[i + 1] + period]
            if all(
                run[shorter_period:] != run[:-shorter_period]
                for shorter_period in range(1, period)
            ):
                runs.append((start, len(run), period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def expected_summary(doc_id: int, words: list[str]) -> dict:
    runs = brute_force_runs(words)
    dropped_positions = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    start, length, period = max(
        runs, key=lambda run: Fraction(*run[1:]), default=(None, None, None)
    )
    return {
        "doc_id": doc_id,
        "n_runs": len(runs),
        "start": start,
        "length": length,
        "period": period,
        "exponent_milli": period and 1000 * length // period,
        "runs_sha256": sha256("".join("{},{},{}\n".format(*run) for run in runs)),
        "collapsed_sha256": sha256(
            " ".join(
                word
                for position, word in enumerate(words)
                if position not in dropped_positions
            )
        ),
    }


def generate_nested_repeats(rng: random.Random, depth: int) -> list[int]:
    if not depth:
        return rng.choices(range(3), k=rng.randint(1, 4))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, rng.randrange(depth))
    ]
    return (unit * 5)[
        : rng.choice(
            [3 * len(unit) - 1, 3 * len(unit), rng.randint(len(unit), 5 * len(unit))]
        )
    ]


def find_document_runs(words: list[int], rule: RunRule = RunRule()) -> list[tuple]:
    return list(
        map(
            tuple,
            find_runs(np.array(words, np.int64), np.array([len(words)]), rule).tolist(),
        )
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 6), min_size=9, max_size=60), st.integers(1, 9))
def test_minimizers_match_sliding_window_minima(values, window):
    windows = [
        range(start, start + window) for start in range(len(values) - window + 1)
    ]
    expected = {
        position
        for positions in windows
        for position in positions
        if values[position] == min(values[i] for i in positions)
    }
    assert find_minimizers(np.array(values, np.uint64), window).tolist() == sorted(
        expected
    )


@pytest.mark.parametrize("rule", [RunRule(), RunRule(1, 3), RunRule(60, 4)])
def test_nested_runs_match_brute_force(rule):
    rng = random.Random(rule.min_words)
    for _ in range(150):
        words = [word for _ in range(3) for word in generate_nested_repeats(rng, 4)]
        assert find_document_runs(words, rule) == brute_force_runs(words, rule)


def test_detects_each_period_at_minimum_run_length_but_not_below():
    for period in range(1, 260):
        min_length = max(24, 3 * period)
        for unit in (list(range(period)), [0] * (period - 1) + [1]):
            assert (0, min_length, period) in find_document_runs(
                (unit * 24)[:min_length]
            )
            assert (2, min_length, period) in find_document_runs(
                [-1, -2, *(unit * 24)[:min_length], -3]
            )
            assert all(
                run[2] != period
                for run in find_document_runs((unit * 24)[: min_length - 1])
            )


def test_self_similar_sequences_match_brute_force():
    fibonacci = [0, 1]
    previous = [0]
    thue_morse = [i.bit_count() % 2 for i in range(2048)]
    while len(fibonacci) < 2500:
        fibonacci, previous = fibonacci + previous, fibonacci
    for words in (fibonacci, thue_morse * 3):
        assert find_document_runs(words) == brute_force_runs(words) != []


def test_edge_case_texts_ties_and_adjacent_documents(spark):
    tied_text = "a b " * 12 + "stop " + "c d e " * 12
    texts = [
        *EDGE_CASE_TEXTS,
        tied_text,
        tied_text,
        "x " * 23,
        "x " * 23,
        "\t x\n" * 24,
        "x X " * 6 + "x x " * 12,
        "é 😀 " * 30,
    ]
    texts += [
        f"{generate_text(1, 40)} {(generate_text(2, 700) + ' ') * 4}{generate_text(3, 40)}"
    ]
    expected = [
        expected_summary(doc_id, split_words(text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        summarize_runs(
            find_periodic_runs(make_documents_df(spark, texts, partitions=1))
        ),
        expected,
    )


def test_very_long_texts_with_very_long_and_very_short_periods(spark):
    unit = " ".join(generate_text(4, 100_001).split())
    actual = sorted(
        find_periodic_runs(
            make_documents_df(
                spark, [f"start {unit} {unit} {unit} end", "la " * 500_000]
            )
        ).collect()
    )
    assert actual == [
        (0, [(1, 300_003, 100_001)], f"start {unit} end"),
        (1, [(0, 500_000, 1)], "la"),
    ]


def test_null_ids_duplicate_rows_and_conflicting_columns(spark):
    docs = frame(spark, [(None, "go " * 30)] * 2, "id bigint, body string")
    result_df = find_periodic_runs(
        add_conflicting_columns(docs, "doc_id", "text", "runs"), key="id", text="body"
    )
    assert result_df.collect() == [(None, [(0, 30, 1)], "go")] * 2


def test_empty_table(spark):
    assert (
        summarize_runs(find_periodic_runs(make_documents_df(spark, []))).collect() == []
    )


def test_sample_corpus_matches_brute_force(spark, small_sample_dir):
    docs = read_table_rows(small_sample_dir, "documents")
    expected = [
        expected_summary(doc["doc_id"], split_words(doc["text"])) for doc in docs
    ]
    assert_same_rows(document_runs(spark, small_sample_dir), expected)
