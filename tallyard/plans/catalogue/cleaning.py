"""CSV ingestion and type parsing for the games catalogue."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lower, regexp_extract, trim

from tallyard.functions.columns import first_matching_reason
from tallyard.functions.text import (
    category,
    parse_number,
    parse_whole_number,
    clean_text,
)
from tallyard.operators.prepare import fill_missing, normalize_columns
from tallyard.session import materialize
from tallyard.sources.files import MALFORMED_LINE, read_csv
from tallyard.sources.schemas import TABLES
from tallyard.sources.sinks import OutputDirectory
from tallyard.sources.warehouse import Warehouse

PLACEHOLDERS = ("tbd", "n/a")
VALID_YEAR_RANGE = (1950, 2030)
MAX_SCORES = {"critic_score": 100, "user_score": 10}


def load_catalogue(
    spark: SparkSession, csv_dir: str, target: str | None = None
) -> DataFrame:
    """Load the catalogue from a directory of CSV files and quarantine invalid rows.

    Writes ``titles``, and ``quarantine`` with the raw fields and a ``reason``; a rerun overwrites both. A header
    mismatch in any file fails the load before either is written. Returns all written rows with any rejection reason.
    """
    output = OutputDirectory(spark, target, "load_catalogue")
    year = regexp_extract(trim("release_year"), r"^([0-9]{4})(?:\.0)?\z", 1).try_cast(
        "int"
    )
    reason = first_matching_reason(
        {
            "malformed": col(MALFORMED_LINE).isNotNull() | col("title_id").isNull(),
            "no_title": clean_text("title").isNull(),
            "no_platform": clean_text("platform").isNull(),
            "bad_year": year.isNull(),
        }
    )
    raw = read_csv(spark, csv_dir, TABLES["game_titles"].schema)
    flagged = materialize(raw.withColumn("reason", reason))
    valid_titles = flagged.filter(col("reason").isNull()).withColumn(
        "release_year", year
    )
    accepted = output.write("titles", valid_titles.drop(MALFORMED_LINE, "reason"))
    rejected = output.write("quarantine", flagged.filter(col("reason").isNotNull()))
    load_results = accepted.unionByName(
        rejected.withColumn("release_year", year), allowMissingColumns=True
    )
    return load_results.select(
        "title_id", "title", "platform", "release_year", "reason"
    )


def build_numeric_parsers() -> dict[str, Callable[[Column], Column]]:
    """Return a string parser for each numeric catalogue column."""
    return {
        "release_year": lambda text: parse_whole_number(text, *VALID_YEAR_RANGE),
        **{
            name: partial(parse_number, highest=max_score)
            for name, max_score in MAX_SCORES.items()
        },
    }


def normalize_titles(titles: DataFrame) -> DataFrame:
    """Clean the text columns of raw titles, lowercase the categorical ones and parse the numeric ones."""
    typed = normalize_columns(
        titles.withColumnRenamed("title", "name"), build_numeric_parsers(), PLACEHOLDERS
    )
    return typed.withColumns(
        {name: lower(name) for name in ("platform", "genre", "age_rating")}
    )


def normalize_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, typed catalogue. Placeholders and unparseable or out-of-range numbers become null."""
    return normalize_titles(Warehouse(spark, data_dir).table("game_titles"))


def fill_missing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing critic scores with the genre median, else the global median; ``origin`` records the source."""
    score = parse_number("critic_score", MAX_SCORES["critic_score"], separators=".")
    titles = Warehouse(spark, data_dir).table("game_titles")
    scores = titles.select(
        "title_id", category("genre").alias("genre"), score.alias("score")
    )
    return fill_missing(scores, "score", ["genre"]).replace(
        "group", "genre", subset="origin"
    )
