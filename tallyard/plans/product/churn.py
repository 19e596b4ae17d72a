"""User churn prediction."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from tallyard.functions.time import DAY, Period
from tallyard.models.churn import FEATURES, build_churn_examples, example_period
from tallyard.models.classifier import train_classifier, with_probability
from tallyard.models.evaluation import compare_predictors
from tallyard.operators.audience import presence
from tallyard.operators.joins import scalar
from tallyard.plans.defaults import AS_OF
from tallyard.session import materialize
from tallyard.sources.sinks import OutputDirectory
from tallyard.sources.warehouse import Warehouse


def churn_risk_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = AS_OF - 14 * DAY,
    window_days: int = 14,
    target: str | None = None,
) -> DataFrame:
    """Score each recently active feed user's ``risk`` of churning in the window that starts at ``cutoff``.

    The model is trained on the cutoff one window earlier, whose labels are known by ``cutoff``. Writes ``model``,
    ``scores`` produced by the saved model, and ``quality``, which compares it with two baselines: the share of
    inactive days, and the churn rate in the training set.
    """
    warehouse = Warehouse(spark, data_dir, verify=True)
    output = OutputDirectory(spark, target, "churn_risk_model")
    train_cutoff = cutoff - window_days * DAY
    activity_period = Period(
        example_period(train_cutoff, window_days).start,
        example_period(cutoff, window_days).end,
    )
    feed, messages = warehouse.logs(activity_period)
    user_days = presence({"feed": feed, "messenger": messages}, "day")
    examples = materialize(
        build_churn_examples(
            user_days, warehouse.table("app_users"), [train_cutoff, cutoff], window_days
        )
    )

    train_df = examples.filter(col("cutoff") == train_cutoff)
    train_classifier(train_df, "churned", FEATURES).write().overwrite().save(
        output.path("model")
    )
    saved_model = PipelineModel.load(output.path("model"))
    scored_df = with_probability(
        saved_model, examples.filter(col("cutoff") == cutoff), "risk"
    )
    scores = output.write(
        "scores", scored_df.select("user_id", "active_days", "churned", "risk")
    )

    predictors = {
        "model": col("risk"),
        "inactive_share": 1 - col("active_days") / window_days,
        "training_rate": scalar(train_df, avg(col("churned").cast("int"))),
    }
    output.write("quality", compare_predictors(scores, "churned", predictors))
    return scores
