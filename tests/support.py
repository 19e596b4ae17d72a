"""Helpers for building small test tables and comparing results with reference SQL queries."""

import math
import os
import re
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyard.plans.statements import result_statements
from tallyard.sources.schemas import TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal": pa.decimal128(18, 2),
    "array": pa.list_(pa.struct([("arm", pa.string()), ("weight", pa.int32())])),
}

get_sql_statements = cache(result_statements)


def at(text: str) -> datetime:
    """Parse an ISO timestamp that omits the year as a datetime in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def write_rows(path: Path, table: str, rows: Sequence[tuple]) -> None:
    """Write rows of a raw table to a single Parquet file, filling missing trailing columns with nulls."""
    columns = re.findall(r"(?:^|, )(\w+) (\w+)", TABLES[table].schema)
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=False)) for row in rows], schema
        ),
        path,
    )


def write_tables(directory: Path, **rows: Sequence[tuple]) -> str:
    """Write all raw tables to a directory and return its path. Unspecified tables are written empty."""
    for table in TABLES:
        write_rows(directory / f"{table}.parquet", table, rows.get(table, []))
    return str(directory)


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the raw tables in `data_dir` and return its rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def run_reference_query(name: str, data_dir: str) -> list[dict]:
    """Run one of the library's named SQL statements in DuckDB and return its rows."""
    return run_sql(get_sql_statements()[name], data_dir)


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def index_by_key(rows: DataFrame | Iterable[dict], *key_cols: str) -> dict:
    """Index rows by a unique key. Single-column keys are scalars and composite keys are tuples."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else list(rows)
    indexed = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(indexed) == len(rows), f"{key_cols} is not a key"
    return indexed


def assert_same_rows(
    actual: DataFrame | Sequence[dict], expected: Sequence[dict]
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=False,
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


def stored(spark: SparkSession, target: Path, table: str) -> list[dict]:
    """Read the rows of a job's output table."""
    return collect_rows(spark.read.parquet(str(target / table)))


def list_parquet_files(directory: Path) -> set[Path]:
    """Recursively list the Parquet part files in a directory. Each write produces new file names."""
    return set(directory.rglob("part-*.parquet"))


def corrupt_files(files: Iterable[Path]) -> None:
    """Overwrite files with invalid bytes so any job that reads them fails. Preserve their sizes and timestamps."""
    for path in files:
        original_stat = path.stat()
        path.write_bytes(b"?" * original_stat.st_size)
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def run_concurrently(tasks: Mapping[Hashable, Callable]) -> dict[Hashable, Future]:
    """Run independent checks in a thread pool, since a small Spark job uses little more than one core."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            key: pool.submit(copy_context().run, task) for key, task in tasks.items()
        }


def get_selected_test_params(
    request: pytest.FixtureRequest, fixture_name: str
) -> list[dict]:
    """Return the parameters of the selected tests in the requesting module that use the given fixture."""
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    return [
        item.callspec.params
        for item in module_items
        if fixture_name in item.fixturenames
    ]


def _row_sort_key(row: dict) -> tuple:
    non_float_key = [
        repr(None if isinstance(value, float) else value) for value in row.values()
    ]
    return non_float_key, [value for value in row.values() if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isfinite(actual) and math.isclose(
            actual, expected, rel_tol=1e-8, abs_tol=1e-10
        )
    return type(actual) is type(expected) and actual == expected
