"""Profiling and cleaning raw tables before analysis."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    struct,
    when,
)

from tallyard.functions.columns import (
    ColumnOrName,
    as_column,
    first_matching_reason,
    alias_columns,
    build_struct,
    rows,
)
from tallyard.functions.numbers import zero_if_null, safe_divide
from tallyard.functions.text import clean_text
from tallyard.operators.joins import join_group_stats
from tallyard.operators.quantiles import compute_quantiles
from tallyard.session import materialize, rebind_to_session, clone_session


def normalize_columns(
    df: DataFrame,
    parsers: Mapping[str, Callable[[Column], Column]],
    placeholders: Sequence[str] = (),
) -> DataFrame:
    """Trim string columns, replace empty strings and placeholders with null, and apply the column parsers.

    Parsers return null for invalid input; ``rejected`` counts the fields in each row that failed to parse.
    """
    cleaned = df.withColumns(
        {
            name: clean_text(name, placeholders)
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )
    parsed = {name: parser(col(name)) for name, parser in parsers.items()}
    parse_failures = [
        (col(name).isNotNull() & value.isNull()).cast("int")
        for name, value in parsed.items()
    ]
    return cleaned.withColumns(
        {**parsed, "rejected": reduce(add, parse_failures, lit(0))}
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null and distinct counts, plus the table's total and duplicate row counts.

    The table is scanned once, which matters most for text files and databases. Distinct rows are unpivoted into
    structs with one field per data type, so all columns are aggregated together without casting any values.
    """
    field_by_type = {
        dtype: f"slot_{index}"
        for index, dtype in enumerate(dict.fromkeys(dtype for _, dtype in df.dtypes))
    }
    null_fields = {
        field: lit(None).cast(dtype) for dtype, field in field_by_type.items()
    }
    column_structs = [
        build_struct(
            position=lit(position),
            is_null=col(name).isNull(),
            **{**null_fields, field_by_type[dtype]: name},
        )
        for position, (name, dtype) in enumerate(df.dtypes)
    ]
    value_counts = (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .select("_copies", rows(*column_structs))
        .groupBy("position", "is_null", *null_fields)
        .agg(F.sum("_copies").alias("stored_rows"), count("*").alias("distinct_rows"))
    )
    count_exprs = {
        "row_count": F.sum("stored_rows"),
        "repeated_rows": F.sum(col("stored_rows") - col("distinct_rows")),
        "null_count": F.sum(when(col("is_null"), col("stored_rows"))),
        "distinct_count": count_if(~col("is_null")),
    }
    names = posexplode(lit(df.columns)).alias("position", "column_name")
    columns = df.sparkSession.range(1, numPartitions=1).select(names)
    column_stats = columns.join(
        value_counts.groupBy("position").agg(*alias_columns(count_exprs)),
        "position",
        "left",
    ).fillna(0)
    null_share = safe_divide("null_count", "row_count").alias("null_share")
    return column_stats.select(
        "column_name",
        "row_count",
        "repeated_rows",
        "null_count",
        null_share,
        "distinct_count",
    )


def count_quality_issues(
    df: DataFrame, keys: Sequence[str], issue_conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row counting all rows (``stored_rows``), duplicates (``repeats``) and distinct rows with each issue."""
    distinct = df.groupBy(*keys, *alias_columns(issue_conditions)).agg(
        count("*").alias("copies")
    )
    return distinct.agg(
        zero_if_null(F.sum("copies")).alias("stored_rows"),
        zero_if_null(F.sum(col("copies") - 1)).alias("repeats"),
        *alias_columns({name: count_if(name) for name in issue_conditions}),
    )


def filter_and_count_rejects(
    df: DataFrame, reject_rules: Mapping[str, Column], *columns: ColumnOrName
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``columns`` for rows matching no reject rule, and count rejected rows by first matching rule.

    The counts are observed in the same pass that writes the rows. Spark records metrics from a job's final stage
    once per partition, so they stay exact when tasks are retried.
    """
    # In Spark 4.1, a session that has used an Observation can no longer send some fitted models to its executors.
    flagged = rebind_to_session(
        df.select(*columns, first_matching_reason(reject_rules).alias("_reason")),
        clone_session(df.sparkSession),
    )
    observation = Observation()
    observed = flagged.observe(
        observation,
        *[count_if(col("_reason") == name).alias(name) for name in reject_rules],
    )
    valid_rows = materialize(observed.filter("_reason IS NULL").drop("_reason"))
    return rebind_to_session(valid_rows, df.sparkSession), observation.get


def deduplicate(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key unchanged, and add the key's row count as ``copies``.

    Null keys compare equal. Uses an aggregation instead of a window so duplicates are combined before the shuffle.
    """
    key_names = [key for key in keys if isinstance(key, str)]
    struct_fields = [
        *order_by,
        *[name for name in df.columns if name not in (*key_names, *order_by)],
    ]
    groups = df.groupBy(*keys).agg(
        F.min(struct(*struct_fields)).alias("_first"), count("*").alias("copies")
    )
    output_columns = [
        name if name in key_names else col("_first")[name].alias(name)
        for name in df.columns
    ]
    return groups.select(*output_columns, "copies")


def fill_missing(
    df: DataFrame, column: str, by: Sequence[str], default: float | None = None
) -> DataFrame:
    """Impute nulls with the exact group median, falling back to the global median and then ``default``.

    ``origin`` records the source of each value: ``own``, ``group``, ``all``, ``default`` or ``none``.
    """
    with_group_median = join_group_stats(
        df, compute_quantiles(df, column, {"_group": 0.5}, by), by
    )
    with_medians = join_group_stats(
        with_group_median, compute_quantiles(df, column, {"_all": 0.5})
    )
    candidates = {
        "own": col(column),
        "group": col("_group"),
        "all": col("_all"),
        "default": lit(default),
    }
    origin = first_matching_reason(
        {name: value.isNotNull() for name, value in candidates.items()}
    )
    filled = {
        column: coalesce(*candidates.values()),
        "origin": coalesce(origin, lit("none")),
    }
    return with_medians.withColumns(filled).drop("_group", "_all")


def trim_outliers(
    df: DataFrame, value: str, lower: float, upper: float, by: Sequence[str] = ()
) -> DataFrame:
    """Keep rows between two exact group quantiles (inclusive), and add the bounds as ``lower`` and ``upper``."""
    bounds = compute_quantiles(df, value, {"lower": lower, "upper": upper}, by)
    return join_group_stats(df, bounds, by).filter(
        col(value).cast("double").between(col("lower"), col("upper"))
    )


def extract_patterns(
    df: DataFrame, text: ColumnOrName, patterns: Mapping[str, str]
) -> DataFrame:
    """Add one column per Java regex containing its first capture group, or null if it is unmatched or empty."""
    return df.withColumns(
        {
            name: nullif(regexp_extract(as_column(text), pattern, 1), lit(""))
            for name, pattern in patterns.items()
        }
    )
