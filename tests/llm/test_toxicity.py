"""Tests for toxicity scoring. The insults in this file are synthetic test data."""

import random
import re
import string
import zlib
from itertools import islice, permutations

import numpy as np
import pytest
from pyspark.ml.regression import IsotonicRegression

from tallyard.llm.lexicon import INSULTS, SECOND_PERSON, Lexicon, learn_lexicons
from tallyard.llm.queries import document_toxicity
from tallyard.llm.tables import SCHEMAS
from tallyard.llm.toxicity import (
    FEATURES,
    fit_toxicity,
    extract_text_features,
    word_traits,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    frame,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
    split_words,
    write_documents,
)
from tests.support import index_by_key

LABELS_SCHEMA = "doc_id bigint, toxic int"


def abusive(seed: int, words: int = 100) -> str:
    """Generate text in which every 30th word is a variant of an invented slur."""
    rng = random.Random(seed)
    variants = [
        f"grubnax{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.choice('lmnrst')}"
        for _ in range(words)
    ]
    return " ".join(
        word if i % 30 else variants[i]
        for i, word in enumerate(generate_text(seed, words).split())
    )


@pytest.fixture(scope="module")
def model(large_spark):
    texts = [
        *[generate_text(i, 100) if i % 6 else abusive(i) for i in range(300)],
        *EDGE_CASE_TEXTS,
    ]
    labels = [
        *[(i, int(i < 300 and i % 6 == 0)) for i in range(len(texts))],
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(large_spark, texts), "label", "fold", "features", "toxic"
    )
    return fit_toxicity(docs_df, frame(large_spark, labels, LABELS_SCHEMA))


def test_extracts_text_features():
    lexicon = Lexicon(
        likely=frozenset({"twit", "grub*", "meh"}), sure=frozenset({"twit", "grub*"})
    )
    words = "You 1d10t! WHAT a twit, meh; one more grubnax here".encode().split()
    features = dict(
        zip(
            FEATURES,
            extract_text_features(bytes(word_traits(word, lexicon) for word in words)),
            strict=True,
        )
    )
    rates = {name: 0.1 for name in FEATURES if name.endswith("_rate")} | {
        "likely_term_rate": 0.3,
        "listed_rate": 0.3,
    }
    shares = {"addressed_share": 1 / 3, "disguised_listed_share": 1 / 3}
    assert features == pytest.approx(rates | shares | {"listed_words": 3, "words": 10})


def reference_features(text: str, lexicon: Lexicon) -> list[float]:
    raw_words = split_words(text)
    stripped_words = [
        word.strip(string.punctuation + "¡¿«»“”„‘’…").lower() for word in raw_words
    ]
    leet_map = dict(zip("013457@$!", "oieastasi", strict=True)) | dict.fromkeys(
        ".-_", ""
    )
    deobfuscated = [
        (
            "".join(leet_map.get(c, c) for c in word)
            if any(map(str.isalpha, word))
            else word
        )
        for word in stripped_words
    ]
    words = [re.sub(r"(.)\1{2,}", r"\1", word) for word in deobfuscated]

    def has_stem(word: str, terms: frozenset) -> bool:
        return any(
            term[-1] == "*" and word.startswith(term[:-1]) and word != term[:-1]
            for term in terms
        )

    indicators = [
        [word in INSULTS for word in words],
        [word in lexicon.sure for word in words],
        [has_stem(word, lexicon.sure) for word in words],
        [word in lexicon.likely or has_stem(word, lexicon.likely) for word in words],
        [word in SECOND_PERSON for word in words],
        [
            word.isupper() and len(stripped) > 1
            for word, stripped in zip(raw_words, stripped_words, strict=True)
        ],
        [word[-1] in "!?" for word in raw_words],
        [
            word != stripped or "*" in stripped
            for word, stripped in zip(words, stripped_words, strict=True)
        ],
    ]
    match_positions = [
        pos
        for pos in range(len(words))
        if any(indicator[pos] for indicator in indicators[:3])
    ]
    addressed_count = sum(
        any(indicators[4][max(pos - 3, 0) : pos + 4]) for pos in match_positions
    )
    shares = [
        count / max(len(match_positions), 1)
        for count in (
            addressed_count,
            sum(indicators[7][pos] for pos in match_positions),
        )
    ]
    rates = [
        count / max(len(words), 1)
        for count in (*map(sum, indicators), len(match_positions))
    ]
    return [*rates, len(match_positions), *shares, len(words)]


def test_features_match_reference_on_random_texts():
    rng = random.Random(1)
    lexicon = Lexicon(
        frozenset({"twit", "grub*", "meh", "nax*"}), frozenset({"twit", "grub*"})
    )
    parts = [
        "you",
        "TÚ",
        "1d10t",
        "jerk",
        "grub",
        "nax",
        "twit",
        "meh",
        "ooo",
        "!",
        "?",
        "*",
        ".",
        "7",
        "É",
        *" " * 12,
    ]
    for text in [
        *EDGE_CASE_TEXTS[1:],
        *["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(500)],
    ]:
        actual = extract_text_features(
            bytes(word_traits(word, lexicon) for word in text.encode().split())
        )
        assert actual.tolist() == pytest.approx(reference_features(text, lexicon)), text


def test_learned_lexicon_has_no_size_or_term_length_limit(spark):
    slurs = [
        *islice(map("".join, permutations("bcdfghjlqxz", 5)), 21_000),
        "grubnax" * 9,
    ]
    texts = [(1, " ".join(slurs * 3))] * 5 + [
        (0, " ".join(f"ok{i}{'aeiou'[i % 5]}y" for i in range(30_000)))
    ] * 16
    rows = [(i % 5, label, text.encode()) for i, (label, text) in enumerate(texts)]
    *_, lexicon = learn_lexicons(
        frame(spark, rows, "fold int, label int, text binary"), folds=5
    )
    assert lexicon.likely >= set(slurs)


def test_calibration_matches_isotonic_fit_on_held_out_rows(large_spark, monkeypatch):
    calibration_rows = []
    original_fit = IsotonicRegression.fit
    monkeypatch.setattr(
        IsotonicRegression,
        "fit",
        lambda self, df: calibration_rows.extend(df.collect())
        or original_fit(self, df),
    )
    texts = [
        abusive(i, 30 + i % 70) if i % 3 == 0 else generate_text(i, 30 + i % 70)
        for i in range(400)
    ]
    labels_df = frame(
        large_spark,
        [(i, int(i % 3 == 0) ^ (i % 7 == 0)) for i in range(400)],
        LABELS_SCHEMA,
    )
    calibration = fit_toxicity(
        make_documents_df(large_spark, texts), labels_df, trees=4
    ).calibration
    assert 50 < len(calibration_rows) < 120

    raw_scores, labels = np.array(calibration_rows).T
    unique_scores = np.unique(raw_scores)
    for score in unique_scores:
        lower_bounds, upper_bounds = (
            unique_scores[unique_scores <= score],
            unique_scores[unique_scores >= score],
        )
        expected = max(
            min(
                labels[(low <= raw_scores) & (raw_scores <= high)].mean()
                for high in upper_bounds
            )
            for low in lower_bounds
        )
        assert calibration.predict(float(score)) == pytest.approx(expected)


def test_detects_unseen_and_obfuscated_variants(large_spark, model):
    toxic = [
        *map(abusive, range(1000, 1020)),
        abusive(1).replace("grubnax", "GRUBN4XXX"),
        abusive(2, 200_000),
    ]
    clean = [
        *[generate_text(i, 100) for i in range(1000, 1020)],
        generate_text(3, 200_000),
        *EDGE_CASE_TEXTS,
    ]
    scores = [
        score
        for _, score in sorted(
            model.score(make_documents_df(large_spark, toxic + clean)).collect()
        )
    ]
    assert [score >= 0.5 for score in scores] == [True] * len(toxic) + [False] * len(
        clean
    )
    assert 0 <= min(scores) and max(scores) <= 1


def test_calibration_is_non_decreasing(model):
    curve = list(model.calibration.predictions)
    assert curve == sorted(curve)


def test_score_depends_only_on_text(large_spark, model):
    docs_df = frame(
        large_spark,
        [(None, abusive(5)), (1, abusive(5)), (1, abusive(5))],
        "id bigint, body string",
    )
    scored = model.score(
        add_conflicting_columns(docs_df, "score", "raw", "text", "doc_id"),
        key="id",
        text="body",
    ).collect()
    assert (len(scored), len({row.score for row in scored})) == (3, 1)


def test_score_is_constant_with_empty_or_single_class_labels(spark):
    docs_df = make_documents_df(spark, [generate_text(i, 30) for i in range(10)])
    for labels, expected in (
        ([], 0.0),
        ([(1, 0), (2, 0)], 0.0),
        ([(1, 1), (2, 1)], 1.0),
    ):
        scored_df = fit_toxicity(docs_df, frame(spark, labels, LABELS_SCHEMA)).score(
            docs_df
        )
        assert {row.score for row in scored_df.collect()} == {expected}


def test_empty_table(large_spark, model):
    assert model.score(make_documents_df(large_spark, [])).isEmpty()


def test_empty_corpus(spark, tmp_path):
    frame(spark, [(1, 1, 1)], SCHEMAS["labels"]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert (
        document_toxicity(spark, write_documents(spark, tmp_path, [])).collect() == []
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    is_held_out = [zlib.crc32(str(i).encode()) % 5 == 0 for i in range(100)]
    texts = [
        abusive(i) if held_out else generate_text(i, 100)
        for i, held_out in enumerate(is_held_out)
    ]
    data_dir = write_documents(spark, tmp_path, texts)
    labels = [(i, 1, int(held_out)) for i, held_out in enumerate(is_held_out)]
    frame(spark, labels, SCHEMAS["labels"]).write.parquet(f"{data_dir}/labels.parquet")
    actual = sorted(document_toxicity(spark, data_dir).collect())
    assert [(row.held_out, row.score) for row in actual] == [
        (held_out, 0.0) for held_out in is_held_out
    ]


def test_held_out_accuracy_on_sample_corpus(spark, large_sample_dir):
    predictions = index_by_key(document_toxicity(spark, large_sample_dir), "doc_id")
    eval_rows = [
        (row["toxic"], predictions[row["doc_id"]])
        for row in read_table_rows(large_sample_dir, "labels")
    ]
    eval_rows = [(toxic, row) for toxic, row in eval_rows if row["held_out"]]
    true_positives = sum(toxic and row["predicted"] for toxic, row in eval_rows)
    assert true_positives >= 0.9 * max(
        sum(toxic for toxic, _ in eval_rows),
        sum(row["predicted"] for _, row in eval_rows),
    )
    assert sum((row["score"] - toxic) ** 2 for toxic, row in eval_rows) < 0.02 * len(
        eval_rows
    )
