"""Game sales by title, platform, market and year. Sales reports are deduplicated; corrections are additive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tallyard.functions.columns import build_struct, rows
from tallyard.functions.numbers import to_money
from tallyard.functions.text import UNKNOWN, category
from tallyard.operators import catalogue
from tallyard.operators.reshape import top_k
from tallyard.plans.catalogue.cleaning import VALID_YEAR_RANGE
from tallyard.sources.warehouse import Warehouse

HAS_AMOUNT = "amount IS NOT NULL"


def platform_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of titles with sales, total sales and growth per platform and year, including zero-sales years."""
    return catalogue.sales_trend(
        _get_yearly_sales(Warehouse(spark, data_dir)), ["platform"]
    )


def sales_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first, peak and last sales year of each title and each platform."""
    entities = rows(
        build_struct(entity=lit("title"), title_id="title_id"),
        build_struct(entity=lit("platform"), title_id=lit(None)),
    )
    sales = _get_yearly_sales(Warehouse(spark, data_dir)).select(
        entities, "platform", "sales_year", "amount"
    )
    return catalogue.lifecycle(sales, ["entity", "platform", "title_id"])


def regional_market_share(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = ("genre", "platform", "age_rating"),
) -> DataFrame:
    """Compute the sales share and rank of each genre, platform and age rating within each regional market."""
    return catalogue.compute_market_share(
        _get_sales_with_attributes(Warehouse(spark, data_dir), "market", dimensions),
        "market",
        dimensions,
    )


def top_titles_per_market(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return the best-selling titles per market and year, including titles missing from the catalogue."""
    warehouse = Warehouse(spark, data_dir)
    group_cols = ["market", "sales_year"]
    totals = (
        aggregate_title_sales(warehouse, group_cols)
        .dropna()
        .withColumn("amount", to_money("amount"))
    )
    top_titles = top_k(totals, top, [desc("amount"), "title_id"], group_cols)
    enriched = top_titles.join(warehouse.table("game_titles"), "title_id", "left")
    return enriched.select(*group_cols, "position", "title_id", "title", "amount")


def aggregate_title_sales(warehouse: Warehouse, by: Sequence[str] = ()) -> DataFrame:
    """Sum ``amount`` per title and optional ``by`` columns, skipping sales reports with a null amount."""
    reports = warehouse.distinct(
        "game_sales", "title_id", *by, "amount", where=HAS_AMOUNT
    )
    return reports.groupBy("title_id", *by).agg(F.sum("amount").alias("amount"))


def _get_sales_with_attributes(
    warehouse: Warehouse, split: str, attributes: Sequence[str]
) -> DataFrame:
    titles = warehouse.table("game_titles").select(
        "title_id", *[category(name).alias(name) for name in attributes]
    )
    return (
        aggregate_title_sales(warehouse, [split])
        .join(titles, "title_id", "left")
        .fillna(UNKNOWN, list(attributes))
    )


def _get_yearly_sales(warehouse: Warehouse) -> DataFrame:
    return _get_sales_with_attributes(warehouse, "sales_year", ["platform"]).filter(
        col("sales_year").between(*VALID_YEAR_RANGE)
    )
