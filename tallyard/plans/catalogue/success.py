"""Factors associated with a game's success. Results are based on historical data and do not imply causation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    lower,
    when,
)

from tallyard.functions.columns import alias_columns, build_struct, rows
from tallyard.functions.numbers import money_sum, zero_if_null
from tallyard.functions.text import UNKNOWN, category, parse_number, clean_text
from tallyard.operators import catalogue
from tallyard.operators.multiplicity import adjust_p_values
from tallyard.operators.reshape import unpivot, union_all
from tallyard.operators.significance import moments, pair_groups, with_t_test
from tallyard.plans.catalogue.cleaning import (
    PLACEHOLDERS,
    MAX_SCORES,
    build_numeric_parsers,
)
from tallyard.plans.catalogue.sales import aggregate_title_sales
from tallyard.session import materialize
from tallyard.sources.sinks import OutputDirectory
from tallyard.sources.warehouse import Warehouse

HIGH_CRITIC_SCORE = 75


def game_success_factors(
    spark: SparkSession,
    data_dir: str,
    factors: Sequence[str] = ("platform", "genre", "age_rating", "critic_score"),
    target: str | None = None,
) -> DataFrame:
    """Test per-title total sales for each platform, genre, age rating and critic score band against all other titles.

    Titles without sales count as 0. Writes ``result``, ``column_quality`` with missing and unparseable
    value counts per column, and ``unknown_titles`` with the sales that have no match in the catalogue.
    """
    warehouse = Warehouse(spark, data_dir, verify=True)
    output = OutputDirectory(spark, target, "game_success_factors")
    titles = warehouse.table("game_titles")
    totals = materialize(aggregate_title_sales(warehouse))
    quality_profiles = [
        _profile_column_quality(warehouse, table)
        for table in ("game_titles", "game_sales")
    ]
    output.write("column_quality", union_all(quality_profiles))
    unmatched = totals.join(titles, "title_id", "anti")
    output.write(
        "unknown_titles",
        unmatched.agg(count("*").alias("titles"), money_sum("amount").alias("amount")),
    )

    levels = {factor: _level(factor) for factor in factors}
    title_sales = titles.join(totals, "title_id", "left").select(
        zero_if_null("amount").alias("sales"), *alias_columns(levels)
    )
    tests = catalogue.compute_factor_effects(
        title_sales, "sales", factors
    ).withColumnsRenamed(
        {"n_level": "titles", "mean_level": "mean_sales", "mean_others": "other_mean"}
    )
    return output.write("result", adjust_p_values(tests, {"p_holm": "holm"}))


def score_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations of critic and user scores with sales, per platform and overall."""
    warehouse = Warehouse(spark, data_dir)
    title_sales = warehouse.table("game_titles").join(
        aggregate_title_sales(warehouse), "title_id"
    )
    scores = {
        name: parse_number(name, max_score) for name, max_score in MAX_SCORES.items()
    }
    pairs = materialize(
        unpivot(
            title_sales,
            [category("platform").alias("platform"), "amount"],
            scores,
            "score_name",
            "score",
        )
    )
    scopes = rows(
        build_struct(scope=lit("platform"), platform="platform"),
        build_struct(scope=lit("all"), platform=lit(None)),
    )
    pairs_by_scope = pairs.select("score_name", scopes, "score", "amount")
    return catalogue.compute_correlation(
        pairs_by_scope, "score", "amount", ["score_name", "scope", "platform"]
    )


def user_score_t_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean user scores for each pair of genres using Welch's and Student's t-tests."""
    titles = Warehouse(spark, data_dir).table("game_titles")
    score = parse_number("user_score", MAX_SCORES["user_score"])
    user_scores = titles.select(
        lower(clean_text("genre")).alias("genre"), score.alias("score")
    )
    genre_stats = (
        user_scores.dropna()
        .groupBy("genre")
        .agg(*alias_columns(moments("score")))
        .filter(col("n") >= 2)
    )
    pairs = pair_groups(
        genre_stats.withColumn("test", explode(lit(["welch", "student"]))),
        "genre",
        ["test"],
    )
    return with_t_test(pairs, "a", "b", equal_var=col("test") == "student").select(
        "genre_a",
        "genre_b",
        "test",
        "n_a",
        "n_b",
        "mean_a",
        "mean_b",
        "std_error",
        "t",
        "df",
        "p_value",
    )


def _level(factor: str) -> Column:
    if factor != "critic_score":
        return category(factor)
    score = parse_number(factor, MAX_SCORES[factor], separators="")
    return (
        when(score >= HIGH_CRITIC_SCORE, "high")
        .when(score < HIGH_CRITIC_SCORE, "low")
        .otherwise(UNKNOWN)
    )


def _profile_column_quality(warehouse: Warehouse, table: str) -> DataFrame:
    """Count the ``missing`` values and unparseable numbers (``unreadable``) in each column."""
    df = warehouse.table(table)
    parsers = build_numeric_parsers()
    counts = []
    for name, dtype in df.dtypes:
        value = clean_text(name, PLACEHOLDERS) if dtype == "string" else col(name)
        parsed = parsers[name](value) if name in parsers else value
        counts.append(
            build_struct(
                table_name=lit(table),
                column_name=lit(name),
                missing=count_if(value.isNull()),
                unreadable=count(value) - count(parsed),
            )
        )
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))
