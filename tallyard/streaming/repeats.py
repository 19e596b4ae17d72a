"""Deduplication for streams with arbitrarily late rows, where state cannot safely be evicted by a watermark.

Previously seen rows are tracked in Spark's RocksDB state store. Each batch looks up only its own rows and uploads
only its own changelog, regardless of state size. The state is checkpointed, so a replayed batch gets the same rows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyard.session import session_settings
from tallyard.sources.sinks import OutputDirectory
from tallyard.streaming.running import start

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it. Nulls compare equal.

    Start the query with :func:`start_dedup_query`.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle. It emits every row updated
    by a batch, and a row is new if its minimum and maximum batch timestamps are equal.
    """
    timestamped = stream.withColumn("_batch", current_timestamp())
    updated = timestamped.groupBy(*stream.columns).agg(
        (F.min("_batch") == F.max("_batch")).alias("_is_new")
    )
    return updated.filter("_is_new").drop("_is_new")


def start_dedup_query(
    writer: DataStreamWriter, output: OutputDirectory, every: timedelta | None
) -> StreamingQuery:
    """Start a query built on :func:`deduplicate_stream`. The writer must fully consume each batch."""
    with session_settings(output.spark, ROCKSDB_STATE_CONFIG):
        return start(writer.outputMode("update"), output, every)
