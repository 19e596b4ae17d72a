import random
import unicodedata
from collections import Counter

import pytest
from pyspark.sql.functions import assert_true

from tallyard.llm import quality
from tallyard.llm.quality import (
    RULES,
    QualityRule,
    RuleEstimate,
    drop_low_quality,
    estimate_rules,
    judge_quality,
)
from tallyard.llm.queries import document_quality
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

# Synthetic low-quality texts, each keyed by the single rule it violates.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 19),
    "repeated_passages": generate_text(2, 30).replace("\n", " ")
    + " "
    + generate_text(2, 30),
    "symbols": generate_text(3, 60).replace(" ", " | "),
    "repeated_lines": "\n".join(
        f"{generate_text(i, 3)}\nmore\nmore" for i in range(12)
    ),
    "word_length": " ".join(generate_text(i, 4).replace(" ", "") for i in range(30)),
    "shouting": generate_text(4, 60).upper(),
    "numbers": " ".join(str(10_000 + 7 * i) for i in range(40)),
}


def reference_base_metrics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def passes_all_rules(text: str, metrics: dict) -> bool:
    n_words = metrics["n_words"]
    n_lines = sum(bool(split_words(line)) for line in text.split("\n"))
    return (
        not metrics["base_failed"]
        and 5 * metrics["n_symbols"] <= n_words
        and 2 * metrics["n_dup_lines"] <= n_lines
        and 2 * n_words <= metrics["word_chars"] <= 14 * n_words
        and 2 * sum(unicodedata.category(character) == "Lu" for character in text)
        <= len(text)
        and 5 * sum(character in "0123456789" for character in text) <= 2 * len(text)
    )


def validate_quality_results(spark, data_dir: str) -> dict:
    results_by_id = index_by_key(document_quality(spark, data_dir), "doc_id")
    docs = read_table_rows(data_dir, "documents")
    assert len(results_by_id) == len(docs)
    for doc in docs:
        row, expected = results_by_id[doc["doc_id"]], reference_base_metrics(
            doc["text"]
        )
        assert {name: row[name] for name in expected} == expected
        assert row["kept"] == passes_all_rules(doc["text"] or "", expected)
    return results_by_id


def test_metrics_match_reference_on_edge_case_texts(spark, tmp_path):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        "a " * 8,
        "a " * 9,
        "x\r\nx\n \n \nx\n",
    ]
    texts += [f"{generate_text(6, 150_000)} {generate_text(6, 40)}"]
    texts += [
        "".join(rng.choices(["a ", "😀 ", "a\n"], k=rng.randrange(80)))
        for _ in range(200)
    ]
    validate_quality_results(spark, write_documents(spark, tmp_path, texts))


def test_rejects_low_quality_and_keeps_clean_texts_in_sample_corpus(spark, sample_dir):
    results_by_id = validate_quality_results(spark, sample_dir)
    labeled_results = [
        (label["quality"], results_by_id[label["doc_id"]])
        for label in read_table_rows(sample_dir, "labels")
    ]
    assert all(
        row["kept"] or row["base_failed"]
        for is_clean, row in labeled_results
        if is_clean
    )
    low_quality_kept = [
        row["kept"] for is_clean, row in labeled_results if not is_clean
    ]
    assert sum(low_quality_kept) <= 0.05 * len(low_quality_kept)


def test_each_rule_rejects_its_low_quality_example(spark):
    docs = frame(
        spark,
        [*LOW_QUALITY_TEXTS.items(), ("clean", generate_text(7, 20))],
        "name string, body string",
    )
    rejection_reasons = {
        row.doc_id: row.rejected_by
        for row in judge_quality(docs, key="name", text="body").collect()
    }
    assert rejection_reasons == {"clean": None} | {
        rule.name: rule.name for rule in RULES
    }


def test_rules_are_ordered_by_rejections_per_cost(spark):
    rules = [
        QualityRule("idle", lambda m: m["n_words"] < 0),
        QualityRule("costly", lambda m: m["n_repeat_words"] > 0),
        QualityRule("cheap", lambda m: m["n_words"] > 30_000),
    ]
    docs = make_documents_df(
        spark,
        [(generate_text(i, 20_000) + " ") * (1 + i % 2) for i in range(40)],
        partitions=1,
    )
    ranked_rules = [
        (estimate.rule.name, estimate.rejected_share)
        for estimate in estimate_rules(docs, rules)
    ]
    assert ranked_rules == [("cheap", 0.5), ("costly", 0.5), ("idle", 0)]


@pytest.mark.parametrize("apply", [judge_quality, drop_low_quality])
def test_rules_short_circuit_after_first_rejection(spark, monkeypatch, apply):
    rules = [
        RULES[0],
        QualityRule("trap", lambda m: assert_true(m["n_words"] >= 20).isNotNull()),
    ]
    monkeypatch.setattr(
        quality,
        "estimate_rules",
        lambda *_, **__: [RuleEstimate(rule, 0, 1) for rule in rules],
    )
    assert apply(
        make_documents_df(spark, ["short", generate_text(8, 30)]), rules
    ).collect()


def test_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (None, generate_text(9, 30)),
        (1, generate_text(9, 30)),
        (1, generate_text(9, 30)),
        (2, None),
    ]
    docs = add_conflicting_columns(
        frame(spark, rows, "doc_id bigint, text string"),
        "kept",
        "n_words",
        "rejected_by",
    )
    result_counts = Counter(
        (row.doc_id, row.kept) for row in judge_quality(docs).collect()
    )
    assert result_counts == {(None, True): 1, (1, True): 2, (2, False): 1}
    filtered_df = drop_low_quality(docs)
    assert (filtered_df.columns, filtered_df.count()) == (docs.columns, 3)


def test_empty_table(spark):
    assert judge_quality(make_documents_df(spark, [])).isEmpty()
    assert drop_low_quality(make_documents_df(spark, [])).isEmpty()
