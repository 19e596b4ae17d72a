"""Small synthetic text corpora for the tests."""

import hashlib
import random
import re
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyard.llm.tables import SCHEMAS

# Edge cases for splitting and counting: null, empty, whitespace-only, Unicode whitespace and multibyte characters.
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "one",
    "no break em\u0085next\x1cfile line",
    "Ünï ΣΊΣΥΦΟΣ İ é 日本語 😀😀 \x00 end\r\n",
)


def frame(
    spark: SparkSession, rows: Sequence[tuple], schema: str, partitions: int = 3
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema).repartition(partitions)


def make_documents_df(
    spark: SparkSession, texts: Sequence[str | None], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return frame(
        spark, list(enumerate(texts)), "doc_id bigint, text string", partitions
    )


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns(
        {name: lit("theirs") for name in (*names, "row", "count", "a.b")}
    )


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random pseudo-words, twelve per line."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "nu", "pe", "ri", "su", "to", "vy", "wo"]
    words = [
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_documents(
    spark: SparkSession, data_dir: Path, texts: Sequence[str | None]
) -> str:
    """Write the texts as a documents table, cycling through twenty sources, and return the corpus directory."""
    rows = [
        (i, text, "en", f"source{i % 20}", text and len(text) or None)
        for i, text in enumerate(texts)
    ]
    frame(spark, rows, SCHEMAS["documents"]).write.parquet(
        str(data_dir / "documents.parquet")
    )
    return str(data_dir)
