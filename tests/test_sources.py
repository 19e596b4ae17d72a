"""Tests for file and database sources, ad hoc SQL and the shared checkpoint directory."""

import csv
import uuid
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from tallyard.functions.time import Period
from tallyard.operators.adhoc import adhoc_sql
from tallyard.plans.adhoc.analyses import (
    LAPSED_CUSTOMERS,
    SqlQuery,
    lapsed_customers,
    sql_series,
)
from tallyard.plans.catalogue.cleaning import load_catalogue
from tallyard.session import discarding_intermediates, materialize, get_checkpoint_dir
from tallyard.sources.files import SchemaError
from tallyard.sources.warehouse import Warehouse, filter_to_previous_day
from tests.support import (
    assert_same_rows,
    at,
    index_by_key,
    run_sql,
    run_reference_query,
    get_sql_statements,
    stored,
    write_rows,
)

HEADER = [
    "title_id",
    "title",
    "platform",
    "genre",
    "age_rating",
    "release_year",
    "critic_score",
    "user_score",
]
ORDERS = [
    (
        user,
        at("03-10 02:30:00.123456"),
        Decimal("9999999999999999.99") if user else None,
    )
    for user in (None, None, -50, 0, 10, 25, 25, 40, 2**62)
]


def write_csv(path: Path, *rows: list) -> None:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows(rows)


def test_catalogue_load_preserves_text_and_quarantines_bad_rows(spark, tmp_path):
    # The synthetic titles exercise CSV parsing edge cases, and the last row is deliberately malformed.
    special_chars_title = ' "Quoted", back\\slash\\\nand 霧 '
    write_csv(
        tmp_path / "in/a.csv",
        HEADER,
        [1, special_chars_title, "Deck", "", "", " 2009.0 ", "80", "7,5"],
    )
    write_csv(
        tmp_path / "in/b.csv",
        HEADER,
        [2, "  ", "", "", "", "1999", "", ""],
        [3, "T", "", "", "", "tbd", "", ""],
        [4, "T", "Deck", "", "", "99", "", ""],
        ["five", "T", "Deck"],
    )
    loaded_df = load_catalogue(spark, str(tmp_path / "in"), str(tmp_path))
    assert set(loaded_df.collect()) == {
        (1, special_chars_title, "Deck", 2009, None),
        (2, "  ", None, 1999, "no_title"),
        (3, "T", None, None, "no_platform"),
        (4, "T", "Deck", None, "bad_year"),
        (None, "T", "Deck", None, "malformed"),
    }
    quarantine = index_by_key(stored(spark, tmp_path, "quarantine"), "title_id")
    assert (
        quarantine[3]["release_year"],
        quarantine[None]["malformed_line"].strip(),
    ) == ("tbd", "five,T,Deck")

    write_csv(tmp_path / "next/a.csv", HEADER, [9, "T", "Deck", "", "", "2020", "", ""])
    assert load_catalogue(spark, str(tmp_path / "next"), str(tmp_path)).collect() == [
        (9, "T", "Deck", 2020, None)
    ]


@pytest.mark.parametrize(
    "header",
    [HEADER[::-1], HEADER[:-1], [*HEADER, "price"]],
    ids=["order", "short", "long"],
)
def test_header_mismatch_in_one_file_fails_load_before_writing(spark, tmp_path, header):
    write_csv(tmp_path / "in/a.csv", HEADER, [1, "T", "Deck", "", "", "2009", "", ""])
    write_csv(tmp_path / "in/b.csv", header, [2] * len(header))
    with pytest.raises(Exception, match="CSV header"):
        load_catalogue(spark, str(tmp_path / "in"), str(tmp_path / "target"))
    assert not (tmp_path / "target").exists()


@pytest.fixture(scope="module")
def database_url(spark):
    """Return the JDBC URL of an embedded in-memory Derby database, which needs no server and opens no port."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    orders_df = spark.createDataFrame(
        ORDERS, "BUYER bigint, PLACED timestamp_ntz, PRICE decimal(18,2)"
    )
    orders_df.coalesce(1).write.jdbc(f"{url};create=true", "orders")
    return url


def test_adhoc_sql_binds_parameters_and_scopes_table_names_to_query(spark):
    spark.range(1).createOrReplaceTempView("numbers")
    tables = {"numbers": spark.range(5), "others": spark.range(2)}
    query = "SELECT count(*) FROM numbers ANTI JOIN others USING (id) WHERE string(id) <> :text"
    assert adhoc_sql(spark, query, tables, {"text": "4"}).first()[0] == 2
    assert adhoc_sql(spark, query, tables, {"text": "4' AND '1' = '2"}).first()[0] == 3
    ordered_df = adhoc_sql(
        spark, "SELECT id, '{x}' FROM others ORDER BY id DESC;", tables
    )
    assert ordered_df.collect() == [(1, "{x}"), (0, "{x}")]
    assert spark.table("numbers").count() == 1


def test_query_parameters_can_be_overridden(spark, small_sample_dir):
    reference_sql = (
        get_sql_statements()["lapsed_customers"]
        .replace("1999", "1996")
        .replace("2000", "1997")
    )
    result_df = lapsed_customers(
        spark, small_sample_dir, replace(LAPSED_CUSTOMERS, parameters={"year": 1996})
    )
    assert_same_rows(result_df, run_sql(reference_sql, small_sample_dir))


def test_sql_series_saves_each_result_and_reuses_earlier_results(
    spark, awkward_dir, tmp_path
):
    summary = index_by_key(
        sql_series(spark, awkward_dir, target=str(tmp_path)), "question"
    )
    results = {name: stored(spark, tmp_path, name) for name in summary}
    assert [row["row_count"] for row in summary.values()] == list(
        map(len, results.values())
    )
    for name in ("frequent_customers", "lapsed_customers", "top_supplier_per_nation"):
        assert_same_rows(results[name], run_reference_query(name, awkward_dir))
    by_region = results["frequent_customers_by_region"]
    assert sum(row["frequent_customers"] for row in by_region) == len(
        results["frequent_customers"]
    )
    discontinued_sql = """SELECT p_partkey FROM part JOIN lineitem ON l_partkey = p_partkey GROUP BY ALL
              HAVING bool_or(year(l_shipdate) = 1999) AND NOT bool_or(year(l_shipdate) = 2000)"""
    assert sum(row["parts"] for row in results["discontinued_parts"]) == len(
        run_sql(discontinued_sql, awkward_dir)
    )


def test_sql_series_validates_all_queries_before_running(
    spark, small_sample_dir, tmp_path
):
    queries = [
        LAPSED_CUSTOMERS,
        SqlQuery("typo", "SELECT lapsd FROM lapsed_customers", ["lapsed_customers"]),
    ]
    with pytest.raises(AnalysisException, match="lapsd"):
        sql_series(spark, small_sample_dir, queries, str(tmp_path))
    assert not any(tmp_path.iterdir())
    with pytest.raises(ValueError, match="folder"):
        SqlQuery("../elsewhere", "SELECT 1", [])


def test_period_filter_prunes_date_partitions(spark, tmp_path):
    table_dir = tmp_path / "feed_actions.parquet"
    row = (1, 1, 1, "view", at("01-02 08:00"), at("01-02 08:00"))
    write_rows(table_dir / "event_date=2024-01-02/part.parquet", "feed_actions", [row])
    (table_dir / "event_date=2024-01-03").mkdir()
    # Deliberately invalid Parquet, so any job that reads this partition fails.
    (table_dir / "event_date=2024-01-03/part.parquet").write_text("not Parquet")
    day_df = Warehouse(spark, str(tmp_path)).table(
        "feed_actions", Period(at("01-02"), at("01-03"))
    )
    assert day_df.collect() == [row]
    assert [
        filter_to_previous_day(day_df, date(2024, 1, run_day)).count()
        for run_day in (2, 3, 4)
    ] == [0, 1, 0]


def test_detects_schema_drift_in_latest_partition_read(spark, tmp_path):
    table_dir = tmp_path / "feed_actions.parquet"
    write_rows(table_dir / "event_date=2024-01-01/part.parquet", "feed_actions", [])
    write_rows(table_dir / "event_date=2024-01-02/part.parquet", "shop_events", [])
    warehouse = Warehouse(spark, str(tmp_path), verify=True)
    warehouse.table("feed_actions", Period(at("01-01"), at("01-02")))
    with pytest.raises(SchemaError, match="post_id is missing"):
        warehouse.table("feed_actions", Period(at("01-01"), at("01-05")))


def test_detects_missing_column_in_older_partition(spark, tmp_path):
    table_dir = tmp_path / "feed_actions.parquet"
    for day, table in enumerate(
        ["feed_actions", "shop_events", "feed_actions"], start=1
    ):
        write_rows(table_dir / f"event_date=2024-01-0{day}/part.parquet", table, [])
    with pytest.raises(SchemaError, match="01-02: post_id is missing"):
        Warehouse(spark, str(tmp_path), verify=True).table("feed_actions")


def test_intermediates_are_stored_in_checkpoint_dir_until_context_exits(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(materialize(spark.range(1)))
    with discarding_intermediates(spark):
        inner_file = get_first_input_file(materialize(spark.range(1)))
        assert inner_file.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
    assert outer_file.exists()
    assert not inner_file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    fake_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(fake_session)
