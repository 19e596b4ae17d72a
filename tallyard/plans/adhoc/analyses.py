"""Ad hoc queries on customers, orders and suppliers. The Spark SQL files are in the ``questions`` directory."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal
from importlib.resources import files
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyard.operators.adhoc import adhoc_sql
from tallyard.operators.reshape import union_all
from tallyard.sources.sinks import OutputDirectory
from tallyard.sources.warehouse import Warehouse


@dataclass(frozen=True)
class SqlQuery:
    """A SQL statement with its input table names and the values to bind to its ``:parameters``."""

    name: str
    sql: str = field(repr=False)
    tables: Sequence[str]
    parameters: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.name.isidentifier():
            raise ValueError(
                f"a question's name also names its table and folder, which {self.name!r} cannot"
            )

    @classmethod
    def bundled(cls, name: str, tables: Sequence[str], **parameters: Any) -> SqlQuery:
        """Load a query bundled with the library."""
        return cls(
            name,
            files(__package__).joinpath("questions", f"{name}.sql").read_text("utf-8"),
            tables,
            parameters,
        )

    @classmethod
    def parse(cls, path: str) -> SqlQuery:
        """Load a query from a TOML file with ``sql``, ``tables`` and optional ``[parameters]``, named after the file."""
        return cls(Path(path).stem, **tomllib.loads(Path(path).read_text("utf-8")))

    def ask(
        self, warehouse: Warehouse, answers: Mapping[str, DataFrame] | None = None
    ) -> DataFrame:
        """Run the query, resolving table names to earlier results in ``answers`` first and to raw tables otherwise."""
        answers = answers or {}
        tables = {
            name: answers[name] if name in answers else warehouse.table(name)
            for name in self.tables
        }
        return adhoc_sql(warehouse.spark, self.sql, tables, self.parameters)


FREQUENT_CUSTOMERS = SqlQuery.bundled(
    "frequent_customers",
    ["customer", "orders"],
    since=date(1997, 1, 1),
    until=date(1999, 1, 1),
    factor=Decimal(2),
)
TOP_SUPPLIERS = SqlQuery.bundled(
    "top_supplier_per_nation",
    ["lineitem", "part", "supplier", "nation"],
    size=25,
    least=5,
)
LAPSED_CUSTOMERS = SqlQuery.bundled(
    "lapsed_customers", ["customer", "orders", "nation", "region"], year=1999
)
STANDARD_QUERIES = (
    FREQUENT_CUSTOMERS,
    SqlQuery.bundled(
        "frequent_customers_by_region",
        ["frequent_customers", "customer", "nation", "region"],
    ),
    LAPSED_CUSTOMERS,
    TOP_SUPPLIERS,
    SqlQuery.bundled("discontinued_parts", ["lineitem", "part"], year=1999),
)


def frequent_customers(
    spark: SparkSession, data_dir: str, question: SqlQuery = FREQUENT_CUSTOMERS
) -> DataFrame:
    """Find the customers who order far more often than is typical for their market segment."""
    return question.ask(Warehouse(spark, data_dir))


def top_supplier_per_nation(
    spark: SparkSession, data_dir: str, question: SqlQuery = TOP_SUPPLIERS
) -> DataFrame:
    """Find the supplier with the most orders for large parts in each nation."""
    return question.ask(Warehouse(spark, data_dir))


def lapsed_customers(
    spark: SparkSession, data_dir: str, question: SqlQuery = LAPSED_CUSTOMERS
) -> DataFrame:
    """Count the customers retained, churned and acquired year over year in each region."""
    return question.ask(Warehouse(spark, data_dir))


def sql_series(
    spark: SparkSession,
    data_dir: str,
    questions: Sequence[SqlQuery] = STANDARD_QUERIES,
    target: str | None = None,
) -> DataFrame:
    """Run queries in order, writing each result under its query's name so that later queries can read it.

    All queries are validated against the table schemas before any is executed. Returns one row per query,
    with its ``parameters`` and the ``columns`` and ``row_count`` of its result.
    """
    names = [query.name for query in questions]
    if not names or len(set(names)) < len(names):
        raise ValueError(
            "a series needs at least one question, and a different name for each"
        )
    warehouse = Warehouse(spark, data_dir, verify=True)
    output = OutputDirectory(spark, target, "sql_series")
    dry_run_results: dict[str, DataFrame] = {}
    for query in questions:
        dry_run_results[query.name] = query.ask(warehouse, dry_run_results)
    results: dict[str, DataFrame] = {}
    for query in questions:
        results[query.name] = output.write(query.name, query.ask(warehouse, results))
    return union_all(
        results[query.name].select(
            lit(position).alias("position"),
            lit(query.name).alias("question"),
            lit(
                ", ".join(f"{name}={value}" for name, value in query.parameters.items())
            ).alias("parameters"),
            lit(", ".join(results[query.name].columns)).alias("columns"),
            count("*").alias("row_count"),
        )
        for position, query in enumerate(questions, start=1)
    )
