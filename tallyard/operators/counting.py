"""Exact distinct counts of integer ids, for batch and streaming queries.

Ids are stored as bits in 64-bit bitmap words, which are merged with a bitwise OR. Sequential ids, like most
event, post and user ids, are therefore aggregated into far fewer rows before the shuffle. Sparse ids cost the
same as ``count_distinct``. Counting a log's ids also ignores duplicate rows, without a separate shuffle to
deduplicate them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count_if,
    expr,
    lit,
    posexplode,
    shiftright,
    when,
)

from tallyard.functions.columns import alias_columns
from tallyard.functions.metrics import DistinctCount
from tallyard.functions.numbers import zero_if_null


def count_distinct_ids(
    df: DataFrame, by: Sequence[str], counts: Mapping[str, DistinctCount]
) -> DataFrame:
    """Return one row per non-empty group, with a column for each distinct count in ``counts``."""
    return (
        build_id_bitmaps(df, by, counts)
        .groupBy(*by)
        .agg(*alias_columns({name: bitmap_cardinality(name) for name in counts}))
    )


def build_id_bitmaps(
    df: DataFrame, by: Sequence[str], counts: Mapping[str, DistinctCount]
) -> DataFrame:
    """Return one row per group, id column and ``id_word``, with a bitmask per count of the ids present in that word."""
    id_columns = list(dict.fromkeys(count.column for count in counts.values()))
    ids = df.select("*", posexplode(array(*id_columns)).alias("id_column", "_id"))
    bit = expr("shiftleft(1L, int(_id & 63))")
    masks = {
        name: bit_or(
            when(
                (col("id_column") == id_columns.index(count.column))
                & expr(count.where),
                bit,
            )
        )
        for name, count in counts.items()
    }
    return (
        ids.withColumn("id_word", shiftright("_id", 6))
        .groupBy(*by, "id_column", "id_word")
        .agg(*alias_columns(masks))
    )


def bitmap_cardinality(mask: str) -> Column:
    """Return an aggregate expression that counts a group's ids in the output of :func:`build_id_bitmaps`."""
    return zero_if_null(F.sum(bit_count(mask)))


@dataclass(frozen=True)
class MergeableCounts:
    """Distinct counts over a deduplicated log, as partial aggregates that can be rolled up to coarser groups.

    Counts of the log's unique key, ``identity``, are plain sums. All others are bitmaps, with one row per ``id_word``.
    """

    counts: Mapping[str, DistinctCount]
    identity: str

    @property
    def bitmap_columns(self) -> list[str]:
        """The counted columns other than ``identity``, in ``id_column`` order."""
        return list(
            dict.fromkeys(
                count.column
                for count in self.counts.values()
                if count.column != self.identity
            )
        )

    def of(self, events: DataFrame, by: Sequence[str]) -> DataFrame:
        """Build partial aggregates with one row per group, ``id_column`` and ``id_word``."""
        word_indices = array(
            *[shiftright(column, 6) for column in self.bitmap_columns] or [lit(0)]
        )
        ids = events.select("*", posexplode(word_indices).alias("id_column", "id_word"))
        agg_exprs = {
            name: self.figure(count, self.is_its_row(count))
            for name, count in self.counts.items()
        }
        return ids.groupBy(*by, "id_column", "id_word").agg(*alias_columns(agg_exprs))

    def figure(self, count: DistinctCount, condition: Column) -> Column:
        """Return the sum or bitmask aggregate for a count, over events whose ids share a bitmap word."""
        is_counted = condition & expr(count.where)
        if count.column == self.identity:
            return count_if(is_counted)
        return bit_or(
            when(is_counted, expr(f"shiftleft(1L, int({count.column} & 63))"))
        )

    def is_its_row(self, count: DistinctCount) -> Column:
        """Check whether a row's ``id_column`` is the one that ``count`` is stored under."""
        return col("id_column") == (
            0
            if count.column == self.identity
            else self.bitmap_columns.index(count.column)
        )

    def merged(self, partials: DataFrame, by: Sequence[str]) -> DataFrame:
        """Roll up partial aggregates to coarser groups."""
        agg_exprs = {
            name: F.sum(name) if self._is_sum(name) else bit_or(name)
            for name in self.counts
        }
        return partials.groupBy(*by, "id_column", "id_word").agg(
            *alias_columns(agg_exprs)
        )

    def totals(self, partials: DataFrame, by: Sequence[str]) -> DataFrame:
        """Reduce partial aggregates to one row per group, with a column for each count."""
        agg_exprs = {
            name: (
                zero_if_null(F.sum(name))
                if self._is_sum(name)
                else bitmap_cardinality(name)
            )
            for name in self.counts
        }
        return partials.groupBy(*by).agg(*alias_columns(agg_exprs))

    def count(self, events: DataFrame, by: Sequence[str]) -> DataFrame:
        """Aggregate events to one row per group, with a column for each count."""
        return self.totals(self.of(events, by), by)

    def settled(
        self, partials: DataFrame, column: str
    ) -> tuple[MergeableCounts, DataFrame]:
        """Convert a column's bitmaps to additive counts. Groups that are merged later must not share any of its ids."""
        count_names = [
            name for name, count in self.counts.items() if count.column == column
        ]
        is_other_column = col("id_column") != self.bitmap_columns.index(column)
        updated_columns = {name: bit_count(name) for name in count_names} | {
            "id_word": when(is_other_column, col("id_word"))
        }
        counts = {
            **self.counts,
            **dict.fromkeys(count_names, DistinctCount(self.identity)),
        }
        return MergeableCounts(counts, self.identity), partials.withColumns(
            updated_columns
        )

    def _is_sum(self, name: str) -> bool:
        return self.counts[name].column == self.identity
