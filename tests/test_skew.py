"""Tests that compare skew-aware operators, which spread hot keys and large groups across tasks, with plain versions."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lag,
    least,
    lit,
    spark_partition_id,
    when,
)

from tallyard.functions.metrics import DistinctCount
from tallyard.operators.adhoc import adhoc_sql
from tallyard.operators.counting import count_distinct_ids, build_id_bitmaps
from tallyard.operators.joins import (
    join_group_stats,
    enrich,
    has_hot_key,
    join_null_safe,
)
from tallyard.operators.ordering import SortedBlocks
from tallyard.operators.quantiles import compute_quantiles, with_mid_rank
from tallyard.plans.adhoc.analyses import TOP_SUPPLIERS
from tallyard.session import fits_broadcast, materialize
from tallyard.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    index_by_key,
    collect_rows,
    run_reference_query,
    write_tables,
)


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def facts(large_spark):
    """Return a skewed fact table in which 90% of rows are exact duplicates of one row."""
    key = when(col("id") % 10 > 0, 7).when(col("id") % 70 > 0, col("id") % 130)
    return large_spark.range(0, 20_000, numPartitions=40).select(key.alias("key"))


@pytest.fixture(scope="module")
def dimension(large_spark):
    return large_spark.range(100).select(
        col("id").alias("key"), F.hex("id").alias("name")
    )


@pytest.fixture(scope="module")
def grouped(large_spark):
    rng = random.Random(0)
    groups = ["huge"] * 300 + [None] * 100 + ["pair", "pair", "single"]
    values_with_ties = [
        rng.choice([float(rng.randrange(9)), rng.random()]) for _ in groups
    ]
    rows = list(zip(range(len(groups)), groups, values_with_ties, strict=True))
    return materialize(
        large_spark.createDataFrame(rows, "id int, name string, x double")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_plain_join(facts, dimension, how):
    actual_df = enrich(facts, dimension, ["key"], how)
    expected_df = facts.join(dimension, "key", how)
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())


def test_skew_join_spreads_exact_duplicates_across_partitions(facts, dimension):
    assert largest_partition_share(facts.join(dimension, "key")) > 0.9
    assert largest_partition_share(enrich(facts, dimension, ["key"], "inner")) < 0.1


def test_skew_join_spreads_hot_key_from_single_input_partition(large_spark, dimension):
    facts_df = large_spark.range(0, 400, numPartitions=1).withColumn(
        "key", least("id", lit(50))
    )
    assert largest_partition_share(enrich(facts_df, dimension, ["key"], "inner")) < 0.1


def test_only_frequent_keys_are_hot(facts, large_spark):
    assert facts.filter(has_hot_key(facts, ["key"])).distinct().collect() == [(7,)]
    uniform_df = large_spark.range(20_000)
    assert uniform_df.filter(has_hot_key(uniform_df, ["id"])).isEmpty()


def test_broadcast_eligibility_depends_on_size(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))


def test_enrich_rejects_mismatched_join_key_types(facts, dimension):
    with pytest.raises(TypeError, match="same types"):
        enrich(facts, dimension.withColumn("key", col("key").cast("int")), ["key"])


def test_group_joins_are_null_safe(grouped):
    counts_df = grouped.groupBy("name").count()
    expected_df = grouped.withColumn(
        "count", count("*").over(Window.partitionBy("name"))
    )
    assert_same_rows(
        join_group_stats(grouped, counts_df, ["name"]), collect_rows(expected_df)
    )
    joined_df = join_null_safe(
        grouped.filter("id = 300").select("name", "id"), counts_df, ["name"], "full"
    )
    assert dict(joined_df.select("name", "id").collect()) == {
        None: 300,
        "huge": None,
        "pair": None,
        "single": None,
    }


@pytest.mark.parametrize("by", [["name"], []])
def test_sorted_blocks_match_window_over_whole_group(grouped, by):
    value = when(col("id") % 5 > 0, col("id"))
    blocks = SortedBlocks.of(grouped, by, ["x", "id"])
    assert blocks.blocks.filter("name = 'huge'").select("_block").distinct().count() > 1
    actual = (
        blocks.with_sums(value, "before", "total")
        .with_max_so_far("highest", value)
        .stored()
        .with_min_from_here("lowest", value)
        .with_previous("previous", value)
    )
    group_window = Window.partitionBy(*by)
    ordered_window = group_window.orderBy("x", "id")
    expected_df = grouped.select(
        "*",
        coalesce(
            F.sum(value).over(
                ordered_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            lit(0),
        ).alias("before"),
        F.sum(value).over(group_window).alias("total"),
        F.max(value).over(ordered_window).alias("highest"),
        F.min(value)
        .over(ordered_window.rowsBetween(0, Window.unboundedFollowing))
        .alias("lowest"),
        lag(value).over(ordered_window).alias("previous"),
    )
    assert_same_rows(actual.frame, collect_rows(expected_df))


def test_quantiles_match_numpy(grouped):
    levels = {"least": 0, "low": 0.1, "median": 0.5, "third": 1 / 3, "greatest": 1}
    rows = grouped.collect()
    quantiles_by_group = index_by_key(
        compute_quantiles(grouped, "x", levels, ["name"]), "name"
    )
    assert set(quantiles_by_group) == {"huge", "pair", "single", None}
    for name, result in quantiles_by_group.items():
        expected = np.quantile(
            [row["x"] for row in rows if row["name"] == name], list(levels.values())
        )
        assert [result[level] for level in levels] == pytest.approx(expected)


def test_quantile_at_exact_rank_is_not_interpolated(spark):
    exponential_df = spark.range(31).select(F.pow(1000, "id").alias("x"))
    assert (
        compute_quantiles(exponential_df, "x", {"low": 0.1}).first()["low"] == 1000**3
    )


def test_ties_share_their_mean_rank(large_spark):
    df = large_spark.createDataFrame(zip([5, 1, 5, 9, 5, 1]), "x int")
    assert dict(with_mid_rank(df, "x", "rank").collect()) == {1: 1.5, 5: 4.0, 9: 6.0}


def test_distinct_id_counts_are_exact_across_bigint_range(large_spark):
    rng = random.Random(1)
    ids = [
        None,
        -(2**63),
        -65,
        -64,
        -1,
        0,
        1,
        31,
        32,
        63,
        64,
        2**32,
        2**63 - 1,
        *range(1000, 1200),
    ]
    rows = [
        (rng.choice(["a", None]), rng.choice(ids), rng.choice([-1, 63, None]))
        for _ in range(3000)
    ]
    df = large_spark.createDataFrame(
        [*rows, ("no ids", None, None)], "name string, big bigint, small int"
    )
    counts = {
        "bigs": DistinctCount("big"),
        "some": DistinctCount("big", "small < 0"),
        "smalls": DistinctCount("small"),
    }
    expected_df = df.groupBy("name").agg(
        count_distinct("big").alias("bigs"),
        count_distinct(when(col("small") < 0, col("big"))).alias("some"),
        count_distinct("small").alias("smalls"),
    )
    assert_same_rows(
        count_distinct_ids(df, ["name"], counts), collect_rows(expected_df)
    )


def test_consecutive_ids_are_packed_into_64_bit_bitmaps(spark):
    assert (
        build_id_bitmaps(spark.range(6400), [], {"ids": DistinctCount("id")}).count()
        == 100
    )


def test_top_suppliers_salts_hot_part_key_without_changing_result(
    large_spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        lineitem=[
            (line // 2, 7 if line % 3 else line % 500 or None, line % 11)
            for line in range(6000)
        ],
        part=[(part, None, None, None, 30 if part % 2 else 10) for part in range(400)],
        supplier=[
            (supplier, f"supplier {supplier}", supplier % 2) for supplier in range(10)
        ],
        nation=[(0, "east"), (1, "west")],
    )
    warehouse = Warehouse(large_spark, data_dir)
    assert_same_rows(
        TOP_SUPPLIERS.ask(warehouse),
        run_reference_query("top_supplier_per_nation", data_dir),
    )

    ctes, _ = TOP_SUPPLIERS.sql.rsplit("SELECT", 1)
    tables = {name: warehouse.table(name) for name in TOP_SUPPLIERS.tables}
    salted_keys_df = adhoc_sql(
        large_spark,
        f"{ctes} SELECT l_partkey, salt FROM salted",
        tables,
        TOP_SUPPLIERS.parameters,
    )
    assert max(Counter(salted_keys_df.collect()).values()) < 60
