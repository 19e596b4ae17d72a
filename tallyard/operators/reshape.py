"""Reshape DataFrames to long format so that one aggregation can cover many dimensions or metrics."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, explode, lit, row_number, sequence, when

from tallyard.functions.columns import ColumnOrName, as_column, build_struct, rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def unpivot(
    df: DataFrame,
    id_cols: Sequence[ColumnOrName],
    values: Mapping[str, ColumnOrName],
    label_col: str,
    value_col: str,
) -> DataFrame:
    """Return one row per input row and entry of ``values``, with the entry's key in ``label_col``."""
    structs = [
        build_struct(**{label_col: lit(name), value_col: as_column(column)})
        for name, column in values.items()
    ]
    return df.select(*id_cols, rows(*structs))


def unpivot_metrics(
    df: DataFrame, id_cols: Sequence[ColumnOrName], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot numeric columns into ``metric`` and ``value``, casting the values to double."""
    return unpivot(
        df,
        id_cols,
        {name: col(name).cast("double") for name in metrics},
        "metric",
        "value",
    )


def unpivot_segments(
    df: DataFrame, id_cols: Sequence[ColumnOrName], dimensions: Sequence[str]
) -> DataFrame:
    """Unpivot attribute columns into ``dimension`` and ``segment``, casting the values to string."""
    return unpivot(
        df,
        id_cols,
        {name: col(name).cast("string") for name in dimensions},
        "dimension",
        "segment",
    )


def expand_filter_cube(df: DataFrame, filter_cols: Sequence[str]) -> DataFrame:
    """Replicate each row for every subset of ``filter_cols``, setting the excluded columns to null.

    ``rolled_up`` is a bitmask of the excluded columns, with the last column as the lowest bit. It distinguishes a
    rollup from a missing value. Pre-aggregate the input: the row count is multiplied by ``2 ** len(filter_cols)``.
    """
    expanded = df.withColumn(
        "rolled_up", explode(sequence(lit(0), lit(2 ** len(filter_cols) - 1)))
    )
    return expanded.withColumns(
        {
            name: when(col("rolled_up").bitwiseAND(2**bit) == 0, col(name))
            for bit, name in enumerate(reversed(filter_cols))
        }
    )


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``position``. ``order_by`` must be a total order.

    Each task keeps only its local top ``k`` rows per group before the shuffle.
    """
    candidates = df if by else df.orderBy(*order_by).limit(k)
    position = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return candidates.withColumn("position", position).filter(col("position") <= k)
