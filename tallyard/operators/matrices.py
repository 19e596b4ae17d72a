"""Distributed inversion of a sparse matrix stored as a DataFrame in coordinate (COO) format."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, floor, lit, sequence, when

from tallyard.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

TILE_SIZE = 512

_ENTRIES_SCHEMA = "row bigint, col bigint, value double"


def invert_matrix(entries: DataFrame, size: int, tile: int = TILE_SIZE) -> DataFrame:
    """Invert a diagonally dominant matrix and return the non-zero ``(row, col, value)`` entries, indexed from 0.

    Uses block Gauss-Jordan elimination on square tiles, with one pass per diagonal tile. Each task holds at most
    four tiles, and zeros are never stored. Entries with duplicate coordinates are summed.
    """
    num_tiles = -(-size // tile)

    def explode_target_tiles(index_col: str, pivot: int) -> Column:
        tile_index = floor(col(index_col) / tile)
        return explode(
            when(tile_index == pivot, sequence(lit(0), lit(num_tiles - 1))).otherwise(
                array(tile_index)
            )
        )

    for pivot in range(num_tiles):
        replicated = entries.withColumn(
            "i", explode_target_tiles("row", pivot)
        ).withColumn("j", explode_target_tiles("col", pivot))
        entries = materialize(
            replicated.groupBy("i", "j").applyInArrow(
                _make_sweep_fn(pivot, size, tile), _ENTRIES_SCHEMA
            )
        )
    return entries


def _make_sweep_fn(pivot: int, size: int, tile: int) -> Callable[[pa.Table], pa.Table]:
    def sweep(entries: pa.Table) -> pa.Table:
        rows, cols, values = (
            entries[name].to_numpy() for name in ("row", "col", "value")
        )

        def build_dense_tile(tile_row: int, tile_col: int) -> np.ndarray:
            in_tile = (rows // tile == tile_row) & (cols // tile == tile_col)
            matrix = np.zeros(
                (min(tile, size - tile_row * tile), min(tile, size - tile_col * tile))
            )
            np.add.at(
                matrix, (rows[in_tile] % tile, cols[in_tile] % tile), values[in_tile]
            )
            return matrix

        i = entries["i"][0].as_py()
        j = entries["j"][0].as_py()
        pivot_inverse = np.linalg.inv(build_dense_tile(pivot, pivot))
        pivot_row_tile = (
            pivot_inverse if j == pivot else pivot_inverse @ build_dense_tile(pivot, j)
        )
        updated = (
            pivot_row_tile
            if i == pivot
            else (0 if j == pivot else build_dense_tile(i, j))
            - build_dense_tile(i, pivot) @ pivot_row_tile
        )
        indices = updated.nonzero()
        return pa.table(
            {
                "row": indices[0] + i * tile,
                "col": indices[1] + j * tile,
                "value": updated[indices],
            }
        )

    return sweep
