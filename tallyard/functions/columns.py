"""Small helpers for building column lists."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, inline, struct, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning expressions unchanged."""
    return col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column in the mapping to its key."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def build_struct(**fields: ColumnOrName) -> Column:
    """Build a struct column from the named fields."""
    return struct(*alias_columns(fields))


def rows(*structs: Column) -> Column:
    """Explode each input row into one row per struct."""
    return inline(array(*structs))


def first_matching_reason(conditions: Mapping[str, Column]) -> Column:
    """Return the key of the first true condition, or null if none match."""
    return coalesce(
        *[when(condition, reason) for reason, condition in conditions.items()]
    )
