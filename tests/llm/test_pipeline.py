from collections import Counter

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from tallyard.llm import queries
from tallyard.llm.tables import SCHEMAS
from tallyard.session import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    frame,
    generate_text,
    add_conflicting_columns,
    write_documents,
)
from tests.llm.test_packing import expected_token_ids, validate_sequence_lengths
from tests.support import assert_same_rows, collect_rows
from tests.test_recovery import simulate_shuffle_loss

# The credentials are made up for the test.
TEXT_WITH_SECRET = (
    f"{generate_text(3, 60)} password=Zq7Zq7Zq7Zq7Zq7 {generate_text(4, 60)}"
)
TEXTS = {
    1: generate_text(1, 200),
    2: generate_text(1, 200).replace("\n", "  "),
    3: generate_text(1, 200) + " and more",
    4: generate_text(2, 100).upper(),
    5: TEXT_WITH_SECRET,
    6: f"{generate_text(5, 100_000, vocabulary=50_000)} token=Zq7Zq7Zq7Zq7Zq7",
    None: generate_text(6, 50),
    **dict(enumerate(EDGE_CASE_TEXTS, 10)),
}


def test_each_stage_processes_previous_stage_output(spark):
    rows = [(doc_id, text, None, None, None) for doc_id, text in TEXTS.items()]
    docs = add_conflicting_columns(
        frame(spark, rows + rows[:1], SCHEMAS["documents"]),
        "digest",
        "kept",
        "secrets",
        "tokens",
    )
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    expected_ids_by_stage = [
        [1, 1, 2, 3, 5, 6, None],
        [1, 3, 5, 6, None],
        [1, 5, 6, None],
        [1, 5, 6, None],
    ]
    for (name, stage), expected_ids in zip(
        cleaning_stages, expected_ids_by_stage, strict=True
    ):
        input_dtypes, docs = docs.dtypes, materialize(stage(spark, docs, ""))
        assert (docs.dtypes, Counter(row.doc_id for row in docs.collect())) == (
            input_dtypes,
            Counter(expected_ids),
        ), name
    assert docs.filter(~col("n_chars").eqNullSafe(length("text"))).isEmpty()

    redacted_texts = {
        doc_id: TEXTS[doc_id].replace("Zq7Zq7Zq7Zq7Zq7", "[SECRET]")
        for doc_id in expected_ids_by_stage[-1]
    }
    validate_sequence_lengths(
        collect_rows(pack(spark, docs, "")), expected_token_ids(redacted_texts)
    )


def test_query_requires_only_the_columns_it_uses(spark, tmp_path):
    add_conflicting_columns(
        frame(spark, [(1, "a")], "doc_id int, text string")
    ).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.duplicate_documents(spark, str(tmp_path))
    assert (result_df.dtypes[0], result_df.count()) == (("doc_id", "bigint"), 1)


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(spark, tmp_path, [])).isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        queries.duplicate_documents,
        queries.near_duplicate_documents,
        queries.document_secrets,
        queries.simhash_documents,
        queries.conversation_faults,
    ],
)
def test_results_are_reproducible_after_shuffle_loss(
    large_spark, small_sample_dir, query
):
    result_df = query(large_spark, small_sample_dir)
    expected = collect_rows(result_df)
    simulate_shuffle_loss(large_spark)
    assert_same_rows(result_df, expected)
