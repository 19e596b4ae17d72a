"""Parameterized Spark SQL over named tables."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def adhoc_sql(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL query that references ``tables`` by name and parameters as ``:name``.

    Values are bound, never interpolated into the SQL. Tables are exposed as common table expressions scoped
    to this query, so their names cannot collide with the session's views or with queries in other threads.
    """
    if not all(name.isidentifier() for name in tables):
        raise ValueError(f"table names must be plain identifiers: {list(tables)}")
    table_args = {
        f"table_{index}": table for index, table in enumerate(tables.values())
    }
    ctes = ", ".join(
        f"`{name}` AS (SELECT * FROM {{{placeholder}}})"
        for name, placeholder in zip(tables, table_args, strict=True)
    )
    if ctes:
        body = query.rstrip().removesuffix(";").replace("{", "{{").replace("}", "}}")
        query = f"WITH {ctes} ({body}\n)"
    return spark.sql(query, args=dict(parameters or {}), **table_args)
