"""Helpers for applying Python functions to text inside Spark tasks, using size-bounded slices of Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from tallyard.llm.expressions import empty_if_null
from tallyard.session import register_pickle_by_value

register_pickle_by_value(__name__)

_SLICE_BYTES = 1 << 20

# Keep text batches small, since each one is held both off-heap and in a Python worker.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
TextFunction = Callable[[Sequence[bytes]], Sequence[pa.Array]]


class BoundedCache(dict):
    """Memoizes a string function for short inputs until full. Never evicts, as frequent inputs tend to appear early."""

    def __init__(
        self, func: Callable[[Any], Any], capacity: int = 400_000, longest: int = 48
    ):
        self._function = func
        self._capacity = capacity
        self._longest = longest

    def __missing__(self, string: str | bytes) -> Any:
        result = self._function(string)
        if len(string) <= self._longest and len(self) < self._capacity:
            self[string] = result
        return result


def encode_utf8(text_col: str) -> Column:
    """Encode a text column as UTF-8 bytes for :func:`iter_text_slices`, treating null as empty."""
    return empty_if_null(text_col).cast("binary").alias("text")


def iter_batch_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices containing roughly ``slice_bytes`` bytes of ``text``. Individual texts are never split."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        _, start_indices, row_counts = np.unique(
            end_offsets // slice_bytes, return_index=True, return_counts=True
        )
        yield from map(batch.slice, start_indices, row_counts)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Sequence[bytes]]]:
    """Yield the non-text columns and the texts of each slice from :func:`iter_batch_slices`."""
    return (
        (batch.drop_columns("text"), batch["text"].to_pylist())
        for batch in iter_batch_slices(batches)
    )


def map_batches(
    df: DataFrame, func: BatchFunction, schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, then release unused Arrow memory so that idle workers do not retain it."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, build_transform: Callable[[], TextFunction], output_ddl: str
) -> DataFrame:
    """Replace the ``text`` column with the columns in ``output_ddl``, computed by a transform built once per task."""
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(output_ddl)])
    column_names = schema.names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        transform = None
        for passthrough, texts in iter_text_slices(batches):
            transform = transform or build_transform()
            yield pa.record_batch(
                [*passthrough.columns, *transform(texts)], names=column_names
            )

    return map_batches(df, process_partition, schema)


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert NumPy arrays to an Arrow ``ListArray`` with one list per input array."""
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, arrays)], dtype=np.int32), np.concatenate(arrays)
    )
