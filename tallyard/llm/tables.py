"""Schemas and reader for the tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the schema columns present in ``<data_dir>/<name>.parquet`` and cast them to their declared types.

    A missing column only causes an error in queries that reference it.
    """
    raw_df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    fields = [
        field
        for field in StructType.fromDDL(SCHEMAS[name])
        if field.name in raw_df.columns
    ]
    return raw_df.select(*[raw_df[field.name].cast(field.dataType) for field in fields])
