"""Distributed running aggregates for groups too large for a window function, which runs each group in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lag,
    least,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tallyard.functions.columns import alias_columns
from tallyard.functions.numbers import zero_if_null
from tallyard.operators.joins import join_null_safe
from tallyard.session import materialize


@dataclass(frozen=True)
class SortedBlocks:
    """A DataFrame range-partitioned on ``by`` and ``order`` into similarly sized blocks, regardless of group skew.

    Window functions run within each block. Aggregates from a group's other blocks are joined from a carry-over
    table with at most two rows per block, since only a block's first and last groups can span blocks. That
    table's size is bounded by the number of shuffle partitions, so it is broadcast.

    Rows with equal ``by`` and ``order`` values share a block, so aggregate ties first or add a tiebreaker.
    """

    blocks: DataFrame
    by: tuple[str, ...]
    order: tuple[str, ...]
    is_split: bool

    @classmethod
    def of(cls, df: DataFrame, by: Sequence[str], order: Sequence[str]) -> SortedBlocks:
        """Range-partition ``df`` into blocks and materialize them, because recomputation may change the boundaries."""
        partitioned = df.repartitionByRange(*by, *order)
        id_columns = {
            "_block": spark_partition_id(),
            "_row": monotonically_increasing_id(),
        }
        blocks = materialize(partitioned.withColumns(id_columns))
        return cls(
            blocks, tuple(by), tuple(order), is_split=len(blocks.inputFiles()) > 1
        )

    @property
    def frame(self) -> DataFrame:
        """The DataFrame with all added columns, excluding the internal block and row IDs."""
        return self.blocks.drop("_block", "_row")

    def with_sums(self, value: Column, before: str, total: str) -> SortedBlocks:
        """Add the sum of ``value`` over the group's preceding rows (``before``) and over the whole group (``total``)."""
        partial_sum = F.sum("_part")
        with_carry = self._carry(
            F.sum(value),
            _earlier=partial_sum.over(self._earlier_blocks()),
            _all=partial_sum.over(self._group),
        )
        local_sum = F.sum(value).over(
            self._in_order().rowsBetween(Window.unboundedPreceding, -1)
        )
        sums = {
            before: zero_if_null("_earlier") + zero_if_null(local_sum),
            total: coalesce("_all", F.sum(value).over(self._block)),
        }
        return replace(
            self, blocks=with_carry.withColumns(sums).drop("_earlier", "_all")
        )

    def with_max_so_far(self, name: str, value: Column) -> SortedBlocks:
        """Add the maximum of ``value`` over the current and preceding rows in the group."""
        return self._with_extreme(name, value, F.max, greatest, backwards=False)

    def with_min_from_here(self, name: str, value: Column) -> SortedBlocks:
        """Add the minimum of ``value`` over the current and following rows in the group."""
        return self._with_extreme(name, value, F.min, least, backwards=True)

    def with_previous(self, name: str, value: Column) -> SortedBlocks:
        """Add ``value`` lagged by one row within the group; null for the group's first row."""
        last_value = max_by(value, struct(*self.order, "_row"))
        with_carry = self._carry(
            last_value, _earlier=lag("_part").over(self._group.orderBy("_block"))
        )
        is_first_in_block = row_number().over(self._in_order()) == 1
        previous = when(is_first_in_block, col("_earlier")).otherwise(
            lag(value).over(self._in_order())
        )
        return replace(
            self, blocks=with_carry.withColumn(name, previous).drop("_earlier")
        )

    def stored(self) -> SortedBlocks:
        """Materialize the blocks so that later steps do not recompute the columns added so far."""
        return replace(self, blocks=materialize(self.blocks))

    @property
    def _group(self) -> WindowSpec:
        return Window.partitionBy(*self.by)

    @property
    def _block(self) -> WindowSpec:
        return Window.partitionBy("_block", *self.by)

    def _in_order(self, backwards: bool = False) -> WindowSpec:
        return self._block.orderBy(
            *map(desc if backwards else asc, [*self.order, "_row"])
        )

    def _earlier_blocks(self, backwards: bool = False) -> WindowSpec:
        window = self._group.orderBy(desc("_block") if backwards else "_block")
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def _with_extreme(
        self,
        name: str,
        value: Column,
        agg_fn: Callable,
        combine_fn: Callable,
        backwards: bool,
    ) -> SortedBlocks:
        with_carry = self._carry(
            agg_fn(value),
            _earlier=agg_fn("_part").over(self._earlier_blocks(backwards)),
        )
        local_extreme = agg_fn(value).over(
            self._in_order(backwards).rowsBetween(Window.unboundedPreceding, 0)
        )
        return replace(
            self,
            blocks=with_carry.withColumn(
                name, combine_fn("_earlier", local_extreme)
            ).drop("_earlier"),
        )

    def _carry(self, partial_agg: Column, **carry_exprs: Column) -> DataFrame:
        """Join cross-block aggregates onto the blocks. They are null for groups contained in a single block."""
        partials = self.blocks.groupBy("_block", *self.by).agg(
            partial_agg.alias("_part")
        )
        spans_blocks = count("*").over(self._group) > 1
        carry_values = partials.select(
            "_block",
            *self.by,
            *alias_columns(carry_exprs),
            spans_blocks.alias("_spans"),
        )
        # A single block has no carry-over; the filter is then constant false, which lets Spark optimize away the join.
        boundary_groups = carry_values.filter(col("_spans") & self.is_split).drop(
            "_spans"
        )
        return join_null_safe(
            self.blocks, broadcast(boundary_groups), ["_block", *self.by], "left"
        )
