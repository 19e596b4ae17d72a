"""Tests for the Spark physical plans of the corpus operators."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tallyard.llm import queries
from tests.test_plans import get_physical_plan


@pytest.fixture
def plans_of(large_spark, small_sample_dir, monkeypatch):
    """Return a function that captures the physical plans of a query's Parquet writes and final result."""
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    def capture_plans(query) -> str:
        result_plan = get_physical_plan(query(large_spark, small_sample_dir))
        return "".join([*plans, result_plan])

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return capture_plans


DIGEST_KEYED_QUERIES = [queries.duplicate_documents, queries.document_shards]


@pytest.mark.parametrize(
    "query",
    [
        *DIGEST_KEYED_QUERIES,
        queries.document_secrets,
        queries.document_quality,
        queries.conversation_examples,
    ],
)
def test_no_python_runs_on_executors(plans_of, query):
    assert not re.search(
        "Python|Pandas|Arrow|RDD|CartesianProduct|NestedLoop", plans_of(query)
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (queries.document_quality, 0),
        (queries.document_tokens, 0),
        (queries.packed_documents, 0),
        (queries.document_runs, 0),
        (queries.conversation_examples, 1),
    ],
)
def test_per_document_operations_add_no_shuffles(plans_of, query, shuffles):
    assert plans_of(query).count("Exchange") == shuffles


def test_exact_duplicates_are_partially_aggregated_before_shuffle(plans_of):
    plans = plans_of(queries.near_duplicate_documents)
    assert re.search(
        r"Aggregate\(keys?=\[digest#\d+\], functions=\[partial_first\(text", plans
    )


@pytest.mark.parametrize("query", [*DIGEST_KEYED_QUERIES, queries.simhash_documents])
def test_digest_queries_scan_text_column_once(plans_of, query):
    assert len(re.findall("ReadSchema: .*text:string", plans_of(query))) == 1
