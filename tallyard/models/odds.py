"""Logistic regression on binary predictors, fitted per group in parallel."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, lit
from pyspark.sql.types import StructType

from tallyard.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-9
_MAX_CONDITION_NUMBER = 1e13
# Cap the change in any cell's log-odds per step to keep Newton's method from overshooting.
_MAX_STEP_SIZE = 2.0
_FIT_SCHEMA = "term string, users bigint, coefficient double, std_error double, odds_ratio double, converged boolean"


def estimate_odds_ratios(
    df: DataFrame, outcome: Column, indicators: Mapping[str, Column], by: Sequence[str]
) -> DataFrame:
    """Return unpenalized maximum-likelihood estimates per group and ``term`` (the intercept and each indicator).

    Null indicators are treated as false. Spark aggregates each group to counts per combination of indicators,
    which are sufficient statistics, so each fit uses at most ``2 ** len(indicators)`` rows. Estimates are null
    if there is no unique finite maximum, for example with a constant indicator or separated outcomes.
    """
    terms = ["intercept", *indicators]
    indicator_cols = [
        indicator.eqNullSafe(True).cast("double").alias(name)
        for name, indicator in indicators.items()
    ]
    cell_counts = df.groupBy(*by, *indicator_cols).agg(
        lit(1.0).alias("intercept"),
        count("*").alias("trials"),
        count_if(outcome).alias("hits"),
    )

    def fit_group(table: pa.Table) -> pa.Table:
        table = table.sort_by([(term, "ascending") for term in terms])
        trials = table["trials"].to_numpy()
        fit = _fit_newton_raphson(
            np.column_stack([table[term].to_numpy() for term in terms]),
            trials,
            table["hits"].to_numpy(),
        )
        estimates = (
            (fit[0], fit[1], np.exp(fit[0]))
            if fit
            else [pa.nulls(len(terms), pa.float64())] * 3
        )
        return pa.table(
            {
                **{key: table[key].take([0] * len(terms)) for key in by},
                "term": terms,
                "users": np.full(len(terms), trials.sum()),
                **dict(
                    zip(
                        ["coefficient", "std_error", "odds_ratio"],
                        estimates,
                        strict=True,
                    )
                ),
                "converged": [fit is not None] * len(terms),
            }
        )

    schema = StructType(
        [*cell_counts.select(*by).schema, *StructType.fromDDL(_FIT_SCHEMA)]
    )
    return cell_counts.groupBy(*by).applyInArrow(fit_group, schema)


def _fit_newton_raphson(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the coefficients and their standard errors, or None if the likelihood has no unique finite maximum.

    With separated outcomes, every step changes some log-odds by about 1, so the fit never converges.
    """
    coefficients = np.zeros(design.shape[1])
    for _ in range(_MAX_ITERATIONS):
        log_odds = design @ coefficients
        p_success = 1 / (1 + np.exp(-log_odds))
        p_failure = 1 / (1 + np.exp(log_odds))
        fisher_information = design.T @ (
            design * (trials * p_success * p_failure)[:, None]
        )
        eigenvalues = np.linalg.eigvalsh(fisher_information)
        if eigenvalues[0] * _MAX_CONDITION_NUMBER <= eigenvalues[-1]:
            return None
        covariance = np.linalg.inv(fisher_information)
        step = (
            covariance
            @ design.T
            @ (successes * p_failure - (trials - successes) * p_success)
        )
        max_change = np.abs(design @ step).max()
        if max_change < _TOLERANCE:
            return coefficients + step, np.sqrt(np.diag(covariance))
        coefficients += step * min(1.0, _MAX_STEP_SIZE / max_change)
    return None
