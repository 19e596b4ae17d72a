"""File utilities and explicit-schema readers for any storage that Spark supports."""

import json
import re
from contextlib import closing, suppress
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

# RFC 4180: quotes are escaped by doubling, fields may span lines and surrounding whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
MALFORMED_LINE = "malformed_line"
FILE_LISTING_SCHEMA = "path string, uri string, bytes bigint, modified timestamp"


class SchemaError(ValueError):
    """Raised when stored data does not match the declared schema."""


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.exists(jvm_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List ``path``, ``uri``, ``bytes`` and ``modified`` for the data files under a glob, without opening them."""
    filesystem, jvm_path = hadoop_path(spark, pattern)
    if not filesystem.globStatus(jvm_path):
        return create_empty_df(spark, FILE_LISTING_SCHEMA)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(pattern)
    )
    listing = files.select("path", "_metadata.file_path", "length", "modificationTime")
    # Without coalesce, Spark would plan as many tasks as it needs to read the file contents.
    return listing.toDF("path", "uri", "bytes", "modified").coalesce(
        spark.sparkContext.defaultParallelism
    )


def write_json_metadata(spark: SparkSession, path: str, metadata: Any) -> None:
    """Write a small value to a single-line JSON file without running a Spark job."""
    filesystem, jvm_path = hadoop_path(spark, path)
    with closing(filesystem.create(jvm_path, True)) as stream:
        stream.write(json.dumps(metadata).encode())


def read_small_file(spark: SparkSession, path: str) -> bytes:
    """Read a file without running a Spark job. Return empty bytes if it is missing."""
    filesystem, jvm_path = hadoop_path(spark, path)
    if not (
        filesystem.isDirectory(jvm_path.getParent()) and filesystem.exists(jvm_path)
    ):
        return b""
    with closing(filesystem.open(jvm_path)) as stream:
        return bytes(stream.readAllBytes())


def read_json_metadata(spark: SparkSession, path: str) -> Any:
    """Read a value written by :func:`write_json_metadata`. Return None if the file is missing or truncated."""
    with suppress(json.JSONDecodeError):
        return json.loads(read_small_file(spark, path))
    return None


def list_matching_names(spark: SparkSession, directory: str, pattern: str) -> set[str]:
    """List the names of a directory's direct children that match a glob. A missing directory gives an empty set."""
    filesystem, jvm_path = hadoop_path(spark, f"{escape_glob(directory)}/{pattern}")
    return {
        status.getPath().getName() for status in filesystem.globStatus(jvm_path) or ()
    }


def list_partition_values(spark: SparkSession, path: str, column: str) -> set[str]:
    """Return the values of a table's ``column=value`` partitions as strings, without listing data files."""
    return {
        name.removeprefix(f"{column}=")
        for name in list_matching_names(spark, path, f"{column}=*")
    }


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in fields])
        .limit(0)
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read Parquet with an explicit schema, which skips inference from footers and supports empty directories."""
    return spark.read.schema(schema).parquet(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files, failing unless their headers list the declared columns in order.

    Malformed rows are kept, with their raw text in the extra column ``MALFORMED_LINE``.
    """
    reader = spark.read.schema(f"{schema}, {MALFORMED_LINE} string").options(
        **CSV_DIALECT
    )
    return reader.options(
        enforceSchema="false", columnNameOfCorruptRecord=MALFORMED_LINE
    ).csv(path)


def read_if_present(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the declared columns of a Parquet table, or return an empty DataFrame if it does not exist yet."""
    empty_df = create_empty_df(spark, schema)
    return (
        read_parquet(spark, path, schema).select(*empty_df.columns)
        if exists(spark, path)
        else empty_df
    )


def verify_schema(spark: SparkSession, path: str, schema: str) -> None:
    """Raise :class:`SchemaError` unless a Parquet table has every declared column with the expected type.

    Reading with an explicit schema would silently fill a missing column with nulls.
    """
    actual_types = dict(spark.read.parquet(path).dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in StructType.fromDDL(schema)
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{path}: {'; '.join(mismatches)}")
