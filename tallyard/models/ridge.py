"""Cross-validated ridge regression from sufficient statistics aggregated in Spark.

Categorical features use smoothed target encoding, so every level is used regardless of cardinality. Spark computes
the Gram matrices (sums of pairwise term products) for each fold's model. These small matrices are enough to fit the
full model, refit it with any feature excluded, and compute the errors on the held-out rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    count,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    when,
    zip_with,
)

from tallyard.functions.columns import build_struct
from tallyard.functions.numbers import zero_if_null, safe_divide
from tallyard.operators.joins import enrich, scalar
from tallyard.operators.reshape import unpivot
from tallyard.session import materialize

# Number of pseudo-observations used to shrink each level's mean towards the global mean.
_SMOOTHING_ROWS = 10


@dataclass(frozen=True)
class DesignMatrixSpec:
    """Defines the design matrix terms: an intercept, a target encoding of each categorical feature, and the value,
    square and missing indicator of each numeric feature. Numeric features should lie roughly between -2 and 2.
    """

    categorical: Mapping[str, Column]
    numeric: Mapping[str, Column]
    levels: DataFrame
    target: str
    folds: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        categorical: Mapping[str, Column],
        numeric: Mapping[str, Column],
        target: str,
        folds: int,
    ) -> DesignMatrixSpec:
        """Build a spec from the target's count and sum per level and fold. ``df`` needs a 1-based ``fold`` column."""
        fold_targets = [
            when(col("fold") == fold, col(target)) for fold in range(1, folds + 1)
        ]
        totals = array(
            *[
                build_struct(n=count(value), sum=zero_if_null(F.sum(value)))
                for value in fold_targets
            ]
        )
        long_df = unpivot(
            df, ["fold", target], {"": lit(""), **categorical}, "attribute", "level"
        )
        level_stats = materialize(
            long_df.groupBy("attribute", "level").agg(totals.alias("totals"))
        )
        return cls(categorical, numeric, level_stats, target, folds)

    @property
    def owners(self) -> list[str]:
        """The name of the source feature for each term."""
        return [
            "intercept",
            *self.categorical,
            *[name for name in self.numeric for _ in range(3)],
        ]

    def with_terms(self, df: DataFrame, holdout_folds: Column) -> DataFrame:
        """Explode ``holdout_folds`` into a ``model`` column and add the ``terms`` for the model holding out that fold.

        To avoid target leakage, the encodings exclude both the held-out fold and the row's own fold.
        """
        enriched_df = df.withColumn(
            "_overall",
            scalar(self.levels.filter(col("attribute") == ""), col("totals")),
        )
        terms = [lit(1.0)]
        for name, level in self.categorical.items():
            join_key = f"_{name}_level"
            totals_col = f"_{name}_totals"
            level_stats = (
                self.levels.filter(col("attribute") == name)
                .select("level", "totals")
                .toDF(join_key, totals_col)
            )
            raw_df = df.withColumn(join_key, level)
            enriched_df = enrich(
                enriched_df.withColumn(join_key, level),
                level_stats,
                [join_key],
                null_safe=True,
                raw_facts=raw_df,
            )
            expected_sum = _out_of_fold_sum(totals_col, "n") * safe_divide(
                _out_of_fold_sum("_overall", "sum"), _out_of_fold_sum("_overall", "n")
            )
            terms.append(
                zero_if_null(
                    (_out_of_fold_sum(totals_col, "sum") - expected_sum)
                    / (_out_of_fold_sum(totals_col, "n") + _SMOOTHING_ROWS)
                )
            )
        for feature in self.numeric.values():
            terms += [
                zero_if_null(feature),
                F.pow(zero_if_null(feature), 2),
                feature.isNull(),
            ]
        term_array = array(*[term.cast("double") for term in terms])
        return enriched_df.withColumn("model", explode(holdout_folds)).select(
            *df.columns, "model", term_array.alias("terms")
        )


@dataclass(frozen=True)
class FoldedRidge:
    """One ridge model per fold, each trained on the other folds.

    ``products`` holds each model's Gram matrices of the terms and the target, for its training and held-out rows.
    """

    design: DesignMatrixSpec
    products: np.ndarray
    penalty: float

    @classmethod
    def fit(
        cls, df: DataFrame, design: DesignMatrixSpec, penalty: float = 10.0
    ) -> FoldedRidge:
        """Fit the models on the rows with a non-null target."""
        num_cols = len(design.owners) + 1
        target = col(design.target)
        gram_df = (
            design.with_terms(
                df.filter(target.isNotNull()), sequence(lit(1), lit(design.folds))
            )
            .withColumn("terms", array_append("terms", target))
            .select("*", posexplode("terms").alias("place", "term"))
            .groupBy("model", (col("fold") == col("model")).cast("int"), "place")
            .agg(
                array(
                    *[
                        F.sum(col("term") * col("terms")[col_index])
                        for col_index in range(num_cols)
                    ]
                )
            )
        )
        products = np.zeros((design.folds, 2, num_cols, num_cols))
        for model, is_held_out, row_index, totals in gram_df.collect():
            products[model - 1, is_held_out, row_index] = totals
        return cls(design, products, penalty)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's out-of-fold prediction, which is null if its fold's model had no training rows."""
        fold_coefficients = [
            self._coefficients(train_gram) for train_gram, _ in self.products
        ]
        row_coefficients = get(
            array(
                *[
                    lit(coefficients).cast("array<double>")
                    for coefficients in fold_coefficients
                ]
            ),
            col("fold") - 1,
        )
        prediction = _total(
            zip_with(
                "terms", row_coefficients, lambda term, coefficient: term * coefficient
            )
        )
        return self.design.with_terms(df, array("fold")).select(
            *df.columns, prediction.alias(output_col)
        )

    def error(self, without: Sequence[str] = ()) -> float | None:
        """Return the out-of-fold root mean squared error of models fitted excluding any features in ``without``."""
        squared_error = num_rows = 0.0
        for train_gram, holdout_gram in self.products:
            coefficients = self._coefficients(train_gram, without)
            if coefficients is not None:
                residual_weights = np.append(coefficients, -1.0)
                squared_error += residual_weights @ holdout_gram @ residual_weights
                num_rows += holdout_gram[0, 0]
        return float(np.sqrt(max(squared_error, 0.0) / num_rows)) if num_rows else None

    def _coefficients(
        self, train_gram: np.ndarray, without: Sequence[str] = ()
    ) -> np.ndarray | None:
        if train_gram[0, 0] == 0:
            return None
        term_indices = np.flatnonzero(
            [feature not in without for feature in self.design.owners]
        )
        penalties = np.diag(self.penalty * (term_indices > 0))
        coefficients = np.zeros(len(self.design.owners))
        coefficients[term_indices] = np.linalg.solve(
            train_gram[np.ix_(term_indices, term_indices)] + penalties,
            train_gram[term_indices, -1],
        )
        return coefficients


def _out_of_fold_sum(totals_col: str, field: str) -> Column:
    """Sum ``field`` over all folds except the row's own fold and the model's held-out fold."""
    return _total(
        F.filter(
            col(totals_col)[field],
            lambda _, i: (i + 1 != col("fold")) & (i + 1 != col("model")),
        )
    )


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
