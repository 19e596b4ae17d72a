"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    get,
    length,
    lit,
    sequence,
    sha2,
    size,
    transform,
    unhex,
    when,
)

from tallyard.functions.columns import ColumnOrName, as_column


def empty_if_null(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(as_column(text), lit(""))


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded text."""
    return unhex(sha2(text, 256))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it at every reference, and for every element inside an array function.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def running_totals(numbers: Column) -> Column:
    """Compute the prefix sums of an integer array in a logarithmic number of passes."""

    def add_shifted(totals: Column, level: Column) -> Column:
        offset = call_function("shiftleft", lit(1), level)
        return transform(
            totals, lambda total, i: total + coalesce(get(totals, i - offset), lit(0))
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), length(F.bin(size(values))) - 1), values, add_shifted
        )

    return let(numbers, scan)


def long_array(values: Sequence[int]) -> Column:
    """Build an array literal of 64-bit integers."""
    return lit(list(values)).cast("array<bigint>")


def binary_search_floor(sorted_bounds: Sequence[int], value: Column) -> Column:
    """Binary search ascending bounds for the index of the last one ``<= value``; return 0 if there is none."""
    steps = lit([1 << bit for bit in reversed(range(len(sorted_bounds).bit_length()))])
    bounds = long_array(sorted_bounds)
    return aggregate(
        steps,
        lit(0),
        lambda i, step: when(get(bounds, i + step) <= value, i + step).otherwise(i),
    )
