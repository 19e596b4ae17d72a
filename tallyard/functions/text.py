"""Column expressions for cleaning, parsing and formatting text. Malformed input never raises an error."""

import re
from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
    when,
)

from tallyard.functions.columns import ColumnOrName, as_column

UNKNOWN = "unknown"


def clean_text(text: ColumnOrName, null_values: Sequence[str] = ()) -> Column:
    """Trim spaces, returning null if the result is empty or matches one of ``null_values`` (case-insensitive)."""
    trimmed = trim(text)
    if not null_values:
        return nullif(trimmed, lit(""))
    return when(~lower(trimmed).isin("", *map(str.lower, null_values)), trimmed)


def category(text: ColumnOrName) -> Column:
    """Normalize text to a trimmed, lowercase category label, or ``unknown`` if it is null or blank."""
    return coalesce(lower(clean_text(text)), lit(UNKNOWN))


def parse_number(text: ColumnOrName, highest: int, separators: str = ".,") -> Column:
    """Parse trimmed text as a double in ``[0, highest]``, returning null if it is invalid or out of range.

    Valid input consists of ASCII digits, optionally followed by one of the decimal separators and more digits.
    """
    trimmed = trim(text)
    fraction_pattern = f"(?:[{re.escape(separators)}][0-9]+)?" if separators else ""
    value = regexp_replace(trimmed, "[^0-9]", ".").try_cast("double")
    # A value just above the limit can round down to it as a double, so check the digits as well.
    exceeds_limit = trimmed.rlike(rf"^0*{highest}[^0-9]0*[1-9]")
    return when(
        trimmed.rlike(rf"^[0-9]+{fraction_pattern}\z")
        & (value <= highest)
        & ~exceeds_limit,
        value,
    )


def parse_whole_number(text: ColumnOrName, lowest: int, highest: int) -> Column:
    """Parse an integer in ``[lowest, highest]`` using the rules of :func:`parse_number` (``2009.0`` becomes 2009)."""
    value = parse_number(text, highest)
    return when((value >= lowest) & ~as_column(text).rlike("[.,]0*[1-9]"), value).cast(
        "int"
    )


def url_parameter_pattern(name: str) -> str:
    """Build a regex whose only group captures the raw value of the first URL query parameter called ``name``.

    Name matching is ASCII case-insensitive, and the URL fragment is ignored.
    """
    return rf"^[^#?]*+\?(?:[^#]*?&)??(?i:{re.escape(name)})=([^&#]*)"


def render_template(template: str, **fields: Column) -> Column:
    """Render a template such as ``"{day}: {share:.1f}"`` from ``fields``, falling back to the row's columns.

    The format spec after the colon is a ``printf`` conversion. Null values are rendered as ``n/a``.
    """
    parts = []
    for literal, name, format_spec, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name is not None:
            value = fields[name] if name in fields else col(name)
            formatted = (
                format_string(f"%{format_spec}", value)
                if format_spec
                else value.cast("string")
            )
            parts.append(when(value.isNotNull(), formatted).otherwise("n/a"))
    return concat(*parts)


def format_plain_number(value: ColumnOrName) -> Column:
    """Format a number with at most six decimal places, without scientific notation or trailing zeros."""
    return call_function("format_number", as_column(value), lit("0.######"))


def format_signed_percent(change: ColumnOrName) -> Column:
    """Format a relative change as a signed percentage, such as ``+4.2%``."""
    return when(
        as_column(change).isNotNull(), format_string("%+.1f%%", as_column(change) * 100)
    )
