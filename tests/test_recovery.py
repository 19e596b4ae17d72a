"""Tests that results are unchanged when shuffle output is lost and completed stages are recomputed."""

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, lit

from tallyard.operators.prepare import filter_and_count_rejects
from tallyard.jobs import get_all_jobs
from tests.support import assert_same_rows, collect_rows


def simulate_shuffle_loss(spark) -> None:
    """Simulate losing the only executor by unregistering its shuffle map outputs."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))


@pytest.mark.parametrize("job", ["missed_call_tests", "bootstrap_ctr_interval"])
def test_jobs_that_use_sampling_are_deterministic_after_shuffle_loss(
    large_spark, awkward_dir, job
):
    result_df = get_all_jobs()[job](large_spark, awkward_dir)
    rows_before_loss = collect_rows(result_df)
    simulate_shuffle_loss(large_spark)
    assert rows_before_loss
    assert_same_rows(result_df, rows_before_loss)


def test_reject_counts_stay_exact_when_upstream_stages_are_recomputed(large_spark):
    numbers_df = large_spark.range(1000).repartition(5).rdd.toDF()
    numbers_df.count()
    simulate_shuffle_loss(large_spark)
    reject_rules = {
        "even": col("id") % 2 == 0,
        "small": col("id") < 100,
        "never": lit(None).cast("boolean"),
    }
    valid_df, reject_counts = filter_and_count_rejects(numbers_df, reject_rules, "id")
    assert (valid_df.count(), valid_df.count(), reject_counts) == (
        450,
        450,
        {"even": 500, "small": 50, "never": 0},
    )
    assert filter_and_count_rejects(
        numbers_df.limit(0), {"small": col("id") < 100}, "id"
    )[1] == {"small": 0}


def test_fitted_models_remain_serializable_after_counting_rejects(spark):
    valid_df, _ = filter_and_count_rejects(
        spark.range(9), {"last": col("id") == 8}, "id"
    )
    training_df = valid_df.select(
        (col("id") % 2).alias("label"), array_to_vector(array("id")).alias("features")
    )
    assert (
        len(
            LogisticRegression(maxIter=1)
            .fit(training_df)
            .transform(training_df)
            .collect()
        )
        == 8
    )
