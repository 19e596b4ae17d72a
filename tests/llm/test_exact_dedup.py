import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from tallyard.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
    misra_gries,
)
from tallyard.llm.queries import DUPLICATE_DOCUMENTS_SQL, duplicate_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    frame,
    generate_text,
    sha256,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from tests.test_plans import get_physical_plan

LONG_TEXT = generate_text(0, 200_000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a b",
    "a\tb",
    "a \n b",
    " a b",
    "A b",
    "a b",
    LONG_TEXT,
    LONG_TEXT + "!",
    LONG_TEXT.replace("\n", "  "),
]
TEXTS += ["hot  text" if i % 3 == 0 else f"text {i % 90}" for i in range(300)]


def brute_force_dedup(rows: list[tuple]) -> list[dict]:
    digests = [
        (doc_id, sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "")))
        for doc_id, text in rows
    ]
    groups = defaultdict(list)
    for doc_id, digest in digests:
        groups[digest].append(doc_id)
    keep_ids = {
        digest: min((i for i in ids if i is not None), default=None)
        for digest, ids in groups.items()
    }
    return [
        {
            "doc_id": i,
            "keep_id": keep_ids[d],
            "group_size": len(groups[d]),
            "kept": i == keep_ids[d],
            "text_sha256": d,
        }
        for i, d in digests
    ]


@pytest.mark.parametrize("counters", [1, 4, 1024])
def test_results_are_independent_of_heavy_hitter_selection(large_spark, counters):
    actual = find_exact_duplicates(
        make_documents_df(large_spark, TEXTS), counters=counters
    )
    assert_same_rows(actual, brute_force_dedup(list(enumerate(TEXTS))))


@pytest.mark.parametrize("counters", [1, 1024])
def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark, counters):
    rows = [
        (1, "x"),
        (1, "x"),
        (None, "x"),
        (2, "x"),
        (None, "y"),
        (None, "y"),
        (1, "z"),
        (3, None),
        (4, ""),
    ]
    docs = add_conflicting_columns(
        frame(spark, rows, "id bigint, body string"),
        "doc_id",
        "digest",
        "keep_id",
        "place",
    )
    options = {"key": "id", "text": "body", "counters": counters}
    assert_same_rows(find_exact_duplicates(docs, **options), brute_force_dedup(rows))
    deduplicated = drop_exact_duplicates(docs, **options)
    assert deduplicated.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(
        [(1, "x"), (None, "y"), (1, "z"), (3, None)]
    )


def test_dedup_keeps_lowest_id_row_per_group_unchanged(large_spark):
    actual = drop_exact_duplicates(
        make_documents_df(large_spark, TEXTS), counters=4
    ).collect()
    expected_ids = [
        row["doc_id"]
        for row in brute_force_dedup(list(enumerate(TEXTS)))
        if row["kept"]
    ]
    assert sorted(actual) == [(i, TEXTS[i]) for i in expected_ids]


def test_misra_gries_error_bound_holds_across_chunks(spark):
    rng = random.Random(1)
    values = [int(rng.paretovariate(0.5)) for _ in range(6000)]
    estimates = dict(
        misra_gries(
            frame(spark, [(v,) for v in values], "v bigint"), "v", counters=9
        ).collect()
    )
    assert 1 < len(estimates) <= 9
    for value, count in Counter(values).items():
        assert count - len(values) / 10 <= estimates.get(value, 0) <= count


def test_values_are_shuffled_once_before_merging_summaries(spark):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)",
        get_physical_plan(misra_gries(spark.range(100), "id", 4)),
    )
    assert shuffle_keys == ["value", "chunk"]


def test_only_verified_heavy_hitters_are_broadcast(spark):
    digests = frame(
        spark,
        [(i, "hot" if i % 3 == 0 else str(i % 50)) for i in range(900)],
        "doc_id int, digest string",
    )
    assert collect_rows(find_heavy_hitters(digests, counters=8)) == [
        {"digest": "hot", "keep_id": 0, "group_size": 300}
    ]


def test_empty_table(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_sample_corpus_matches_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        result = connection.sql(DUPLICATE_DOCUMENTS_SQL)
        expected = [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]
    assert_same_rows(duplicate_documents(spark, sample_dir), expected)
