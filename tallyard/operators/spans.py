"""Count the time spans open at given timestamps, using a sweep line over their endpoints instead of a range join.

Spans are half-open intervals, ``[start, end)``. The sweep is split into blocks, so it scales to groups of any size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyard.functions.columns import ColumnOrName, alias_columns, build_struct, rows
from tallyard.functions.numbers import zero_if_null
from tallyard.operators.joins import enrich
from tallyard.operators.ordering import SortedBlocks
from tallyard.operators.reshape import union_all
from tallyard.session import materialize


def compute_span_deltas(
    spans: DataFrame, by: Sequence[str], start: ColumnOrName, end: ColumnOrName
) -> DataFrame:
    """Emit a ``change`` of +1 for each span's start and -1 for its end, with the timestamp in ``at``."""
    return spans.select(
        *by,
        rows(
            build_struct(at=start, change=lit(1)), build_struct(at=end, change=lit(-1))
        ),
    )


def compute_presence_deltas(deltas: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge overlapping spans from :func:`compute_span_deltas`, keeping only transitions to or from zero open spans."""
    running_totals = _accumulate_deltas(deltas, by, ["change"])
    was_open = (col("change_sum") - col("change") > 0).cast("int")
    is_open = (col("change_sum") > 0).cast("int")
    return materialize(
        running_totals.filter(was_open != is_open).select(
            *by, "at", (is_open - was_open).alias("change")
        )
    )


def with_open_span_counts(
    df: DataFrame, by: Sequence[str], time_col: str, deltas: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a column for each key of ``deltas`` with the number of the group's spans open at the row's ``time_col``.

    The counts are null where any ``by`` column is null.
    """
    query_points = df.select(
        *by, col(time_col).alias("at"), lit(1).alias("asked")
    ).dropna()
    delta_dfs = [
        delta_df.select(*by, "at", col("change").alias(name))
        for name, delta_df in deltas.items()
    ]
    running_totals = _accumulate_deltas(
        union_all([query_points, *delta_dfs]), by, list(deltas), "asked"
    ).filter("asked > 0")
    counts = running_totals.select(
        *by,
        col("at").alias(time_col),
        *alias_columns({name: f"{name}_sum" for name in deltas}),
    )
    return enrich(df, materialize(counts), [*by, time_col])


def _accumulate_deltas(
    deltas: DataFrame, by: Sequence[str], delta_cols: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Sum the deltas per group and timestamp, adding a running total ``<name>_sum`` for each of ``delta_cols``."""
    net_deltas = deltas.groupBy(*by, "at").agg(
        *alias_columns(
            {name: zero_if_null(F.sum(name)) for name in (*delta_cols, *extra_cols)}
        )
    )
    blocks = SortedBlocks.of(net_deltas, by, ["at"])
    for name in delta_cols:
        blocks = blocks.with_sums(col(name), f"{name}_sum", "_total")
    return blocks.frame.withColumns(
        {f"{name}_sum": col(f"{name}_sum") + col(name) for name in delta_cols}
    )
