"""Regularized logistic regression that handles unseen categories and single-class training data."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyard.operators.reshape import union_all

_ALL_LEVELS = 2**31 - 1
_REG_PARAM = 0.002
_PRIOR_WEIGHT = 0.01
# Floating-point sums vary with summation order, so probabilities are rounded to remove that noise.
_DECIMALS = 9


def train_classifier(
    examples: DataFrame,
    label: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
) -> PipelineModel:
    """Fit a binary classifier for ``label``. Numeric features should be non-null and similarly scaled."""
    # One low-weight synthetic example per class keeps the fit well-defined for any input.
    prior = examples.sparkSession.range(0, 2, numPartitions=1).select(
        col("id").alias("label"),
        lit(_PRIOR_WEIGHT).alias("weight"),
        *[lit(0.0).alias(name) for name in numeric_cols],
    )
    observed = examples.select(
        col(label).cast("bigint").alias("label"),
        lit(1.0).alias("weight"),
        *numeric_cols,
        *categorical_cols,
    )
    # One-hot encode every level of each categorical column, including null. Unseen levels encode as all zeros.
    levels = ", ".join(
        f"concat_ws('=', '{name}', `{name}`)" for name in categorical_cols
    )
    encoding_stages = [
        SQLTransformer(statement=f"SELECT *, array({levels}) AS _levels FROM __THIS__"),
        CountVectorizer(inputCol="_levels", outputCol="_slots", vocabSize=_ALL_LEVELS),
    ]
    stages = [
        *(encoding_stages if categorical_cols else []),
        VectorAssembler(
            inputCols=(
                [*numeric_cols, "_slots"] if categorical_cols else [*numeric_cols]
            ),
            outputCol="features",
        ),
        LogisticRegression(
            weightCol="weight", regParam=_REG_PARAM, standardization=False
        ),
    ]
    return Pipeline(stages=stages).fit(union_all([observed, prior]))


def with_probability(
    model: PipelineModel, examples: DataFrame, output_col: str
) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    probability = F.round(vector_to_array("probability")[1], _DECIMALS)
    return model.transform(examples).select(
        *examples.columns, probability.alias(output_col)
    )
