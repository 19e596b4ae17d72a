"""Pipeline that turns raw documents into packed training sequences.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR TARGET``. Each stage consumes the previous stage's output and is
materialized to the shared directory before the next one starts. Stages process full texts of any length, preserve
arbitrary extra columns until the packing stage, and return an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyard.llm.exact_dedup import drop_exact_duplicates
from tallyard.llm.near_dedup import drop_near_duplicates
from tallyard.llm.quality import drop_low_quality
from tallyard.llm.queries import packed_pieces
from tallyard.llm.secrets import redact_secrets
from tallyard.llm.tables import read_table
from tallyard.session import build_session, discarding_intermediates, materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows get the same outcome."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace and keeping one row with the smallest ID. Null text counts as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, linked by an 80% overlap of five-word shingles.

    Null texts and texts with no words never match and are retained. Duplicate rows are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def redact_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials that appear to be live, treating each document as a repository and its source as the owner.

    All rows are retained and ``n_chars`` is recomputed. Null text stays null, and null sources count as one owner.
    """
    redacted_df = redact_secrets(docs, repository="doc_id", owner="source")
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 2,048 tokens.

    All rows are packed, including duplicates. Null or empty text yields only the end token, and long texts are split.
    """
    # Earlier stages have grown the executor heaps, leaving less memory for the Python workers.
    return packed_pieces(docs, slice_bytes=4 << 20)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("secret_scans", redact_live_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    The first stage drops null, empty and very short texts, and the second drops duplicate rows. Nulls in other columns
    have no effect. Empty input produces an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("target", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session()
    with discarding_intermediates(spark):
        run(spark, args.data_dir).write.parquet(args.target)


if __name__ == "__main__":
    main()
