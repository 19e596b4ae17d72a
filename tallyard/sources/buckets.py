"""Bucketed log storage, so that one shuffle serves every later join and aggregation on the bucket key.

The directory holds plain Parquet files plus a layout metadata file, which is written last. Spark uses bucketing only
for catalog tables, so the reader registers an external table from that metadata. No persistent metastore is needed.
"""

import uuid
import zlib
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyard.operators.joins import SALT_COLUMN, SaltedLayout
from tallyard.sources.files import hadoop_path, read_json_metadata, write_json_metadata

_METADATA_FILE = "_buckets.json"


def write_buckets(
    df: DataFrame, path: str, key: str, id_column: str, buckets: int
) -> SaltedLayout:
    """Write a log to a new directory, one file per bucket. Hot keys are salted across buckets by ``id_column``."""
    spark = df.sparkSession
    table_name = f"tallyard_{uuid.uuid4().hex}"
    layout = SaltedLayout.planned(df, key, buckets)
    salted_df = layout.applied(df, id_column).repartition(buckets, key, SALT_COLUMN)
    writer = (
        salted_df.write.format("parquet")
        .bucketBy(buckets, key, SALT_COLUMN)
        .sortBy(key, SALT_COLUMN, id_column)
    )
    writer.option("path", _qualify_path(spark, path)).saveAsTable(table_name)
    # The table is external, so dropping it removes only the catalog entry.
    spark.sql(f"DROP TABLE {table_name}")
    write_json_metadata(
        spark,
        f"{path}/{_METADATA_FILE}",
        {"name": table_name, "buckets": buckets, "split": asdict(layout)},
    )
    return layout


def read_buckets(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """Read the declared columns and salted layout of a :func:`write_buckets` log. Return None for any other table."""
    metadata = read_json_metadata(spark, f"{path}/{_METADATA_FILE}")
    if metadata is None:
        return None
    layout = SaltedLayout(**metadata["split"])
    location = _qualify_path(spark, path)
    # Hash the location into the name so that a copied directory gets its own catalog table.
    table_name = f"{metadata['name']}_{zlib.crc32(location.encode())}"
    if not (table_name.isidentifier() and layout.key.isidentifier()):
        raise ValueError(f"{path}/{_METADATA_FILE} does not hold plain names")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({schema}, {SALT_COLUMN} int) USING parquet "
        f"CLUSTERED BY ({layout.key}, {SALT_COLUMN}) INTO {int(metadata['buckets'])} BUCKETS LOCATION :location",
        args={"location": location},
    )
    df = spark.table(table_name)
    return df.select(*df.drop(SALT_COLUMN).columns, layout.marked(col(SALT_COLUMN)))


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path, since the catalog would resolve a relative one against its warehouse directory."""
    filesystem, location = hadoop_path(spark, path)
    return filesystem.makeQualified(location).toString()
