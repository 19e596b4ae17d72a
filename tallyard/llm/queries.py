"""Queries that run each corpus operator on its full input table with production settings.

Results contain counts and digests instead of texts and tokens, so they are small enough to store and compare.
"""

import os
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tallyard.llm import (
    bpe,
    chat,
    exact_dedup,
    licenses,
    near_dedup,
    packing,
    periodic,
    quality,
    repair,
    secrets,
    sharding,
    simhash,
    toxicity,
)
from tallyard.llm.tables import read_table

# DuckDB SQL equivalent of duplicate_documents, used as the reference in tests.
DUPLICATE_DOCUMENTS_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = min(doc_id) OVER copies AS kept, text_sha256
FROM digests
WINDOW copies AS (PARTITION BY text_sha256)
"""


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same whitespace-normalised text."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, treating the document as a repository and its source as the owner.

    ``spans`` lists all base detector findings, plus other findings classified as live, as ``kind:start:end``.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    scanned = secrets.scan_secrets(docs, repository="doc_id", owner="source")
    base_kinds = [detector.kind for detector in secrets.BASE_DETECTORS]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return array_join(spans, ",")

    reported = F.filter(
        "secrets",
        lambda finding: finding["kind"].isin(base_kinds)
        | (finding["verdict"] == secrets.LIVE),
    )
    return scanned.select(
        "doc_id",
        *[
            size(filter_findings("kind", kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(reported).alias("spans"),
        format_spans(filter_findings("verdict", secrets.LIVE)).alias("live_spans"),
        format_spans(filter_findings("verdict", secrets.EXAMPLE)).alias(
            "example_spans"
        ),
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign documents to shards balanced by byte size, keeping identical texts in the same shard."""
    manifest = sharding.assign_shards(read_table(spark, data_dir, "documents"), shards)
    # Byte-balanced shards are recomputed when the shard count changes, so no assignment is guaranteed for shards + 1.
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, whether it fails a base rule, and whether it passes all rules."""
    report = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = quality.judge_quality(
        read_table(spark, data_dir, "documents"), report=report
    )
    base_failed = reduce(
        or_,
        [
            rule.rejects({name: col(name) for name in report})
            for rule in quality.BASE_RULES
        ],
    )
    return evaluated.select("doc_id", *report, base_failed.alias("base_failed"), "kept")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction. The 20% ``held_out`` split's labels are not used in training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count, with digests of the token ids and the decoded text."""
    docs = read_table(spark, data_dir, "documents")
    vocab_path = get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    return bpe.encode_texts(docs, vocab_path, round_trip=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed 2,048-token sequences, with a checksum of its token ids."""
    return packed_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "tokens"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively at 80% word-bigram overlap, and map each to the first in its cluster."""
    return near_dedup.find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        near_dedup.SimilarityConfig(shingle_words=2),
    )


def simhash_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and the first document in its cluster.

    Documents are linked transitively when their fingerprints are within Hamming distance 4.
    """
    return simhash.find_simhash_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, distance=4
    )


def document_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic run count and the run with the most repeats."""
    return periodic.summarize_runs(
        periodic.find_periodic_runs(read_table(spark, data_dir, "documents"))
    )


def document_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licence from its own text. Documents have no parent directory to inherit one from."""
    files = read_table(spark, data_dir, "documents").withColumn(
        "path", col("doc_id").cast("string")
    )
    return licenses.scan_licenses(files, repository="source").select(
        "doc_id", "license", "similarity"
    )


def conversation_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's counts and digests, computed from its training examples."""
    return chat.audit_examples(
        chat.build_prefix_examples(
            read_table(spark, data_dir, "conversations"), keep_unanswered=True
        )
    )


def conversation_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's faults and the minimum-cost edits that make it valid."""
    return repair.repair_conversations(
        read_table(spark, data_dir, "conversations")
    ).report


def packed_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None, **options
) -> DataFrame:
    """Pack documents using the word-level vocabulary, with id 1 as the end-of-document token."""
    vocab_path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    chunks = packing.pack_documents(
        docs, vocab_path, end_id=1, wordwise=True, **options
    )
    checksum = crc32("tokens").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "tokens",
    )


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "pass tokenizer_dir, or set TOKENIZER_DIR to the folder of vocabulary files"
        )
    return os.path.join(directory, name)
