"""Game sales prediction from catalogue features."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, log

from tallyard.functions.hashing import hash_bucket
from tallyard.functions.numbers import positive_or_null
from tallyard.functions.text import category
from tallyard.models.ridge import DesignMatrixSpec, FoldedRidge
from tallyard.plans.catalogue.cleaning import normalize_titles
from tallyard.plans.catalogue.sales import aggregate_title_sales
from tallyard.session import materialize
from tallyard.sources.sinks import OutputDirectory
from tallyard.sources.warehouse import Warehouse

_CATEGORICAL_FEATURES = ("platform", "genre", "age_rating")
# (centre, scale) for each numeric feature. Fixed rather than fitted, to avoid data leakage between folds.
_FEATURE_SCALING = {
    "release_year": (2010, 10),
    "critic_score": (70, 15),
    "user_score": (7, 1.5),
}


def game_sales_model(
    spark: SparkSession, data_dir: str, folds: int = 5, target: str | None = None
) -> DataFrame:
    """Return out-of-fold ridge regression predictions of each title's log sales.

    Writes ``importance``: the out-of-fold RMSE and its increase when each feature is dropped.
    """
    warehouse = Warehouse(spark, data_dir, verify=True)
    titles = materialize(
        normalize_titles(warehouse.table("game_titles"))
        .join(aggregate_title_sales(warehouse), "title_id", "left")
        .select(
            "title_id",
            (hash_bucket(lit("fold"), "title_id") % folds + 1)
            .cast("int")
            .alias("fold"),
            log(positive_or_null("amount")).alias("actual"),
            *_CATEGORICAL_FEATURES,
            *_FEATURE_SCALING,
        )
    )
    scaled_features = {
        name: (col(name) - centre) / scale
        for name, (centre, scale) in _FEATURE_SCALING.items()
    }
    design = DesignMatrixSpec.of(
        titles,
        {name: category(name) for name in _CATEGORICAL_FEATURES},
        scaled_features,
        "actual",
        folds,
    )
    model = FoldedRidge.fit(titles, design)

    rmse_pdf = pd.DataFrame(
        [
            (name, model.error(), model.error(without=[name]))
            for name in (*_CATEGORICAL_FEATURES, *_FEATURE_SCALING)
        ]
    )
    report = spark.createDataFrame(
        rmse_pdf, "attribute string, rmse double, rmse_without double"
    )
    importance = report.withColumn("importance", col("rmse_without") - col("rmse"))
    OutputDirectory(spark, target, "game_sales_model").write("importance", importance)
    return model.predict(titles, "predicted").select(
        "title_id", "fold", "actual", "predicted"
    )
