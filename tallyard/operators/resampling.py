"""A/A splits and the Poisson bootstrap.

Each task multiplies its units' values by a matrix of random weights, so only one row of sums per task,
group and replicate is shuffled. The weights are derived by hashing the salt, unit and replicate, so they
do not depend on row order, partitioning or task retries.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    from_json,
    lit,
    percentile,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallyard.functions.columns import ColumnOrName, as_column, alias_columns
from tallyard.functions.numbers import (
    FLOAT_TOLERANCE,
    zero_if_null,
    positive_or_null,
    safe_divide,
)
from tallyard.operators.multiplicity import is_significant
from tallyard.operators.significance import (
    aggregate_with_control,
    both_have_min_size,
    with_t_test,
)
from tallyard.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Small enough for a chunk's weight matrix to fit in the CPU cache.
_UNITS_PER_CHUNK = 64


def run_aa_tests(
    units: DataFrame,
    value: ColumnOrName,
    num_splits: int,
    salt: str,
    unit_col: str = "user_id",
) -> DataFrame:
    """Randomly assign units to two groups with equal probability ``num_splits`` times, and run Welch's t-test on each split.

    Returns one row per ``split_no``, with ``n_``, ``mean_`` and ``var_`` columns for groups a and b and the test results.
    """
    x = as_column(value).cast("double")
    values = {"n": lit(1.0), "total": x, "squares": x * x}
    sums = _compute_weighted_sums(
        units.filter(x.isNotNull()),
        unit_col,
        salt,
        values,
        (),
        _make_split_weights_fn(num_splits),
    )
    sum_sq_dev = col("squares") - safe_divide(F.pow("total", 2), "n")
    stats = {
        "n": col("n").cast("bigint"),
        "mean": safe_divide("total", "n"),
        "var": safe_divide(
            when(sum_sq_dev > FLOAT_TOLERANCE * col("squares"), sum_sq_dev).otherwise(
                0.0
            ),
            positive_or_null(col("n") - 1),
        ),
    }
    in_group = {"a": col("replicate") < num_splits, "b": col("replicate") >= num_splits}
    split_stats = sums.groupBy(
        (col("replicate") % num_splits + 1).alias("split_no")
    ).agg(
        *[
            F.max(when(in_group[group], stat)).alias(f"{name}_{group}")
            for name, stat in stats.items()
            for group in "ab"
        ]
    )
    split_ids = units.sparkSession.range(1, num_splits + 1, numPartitions=1)
    all_splits = split_ids.select(col("id").cast("int").alias("split_no"))
    split_stats = all_splits.join(split_stats, "split_no", "left").withColumns(
        {"n_a": zero_if_null("n_a"), "n_b": zero_if_null("n_b")}
    )
    return with_t_test(split_stats, "a", "b")


def simulate_power(
    splits: DataFrame, lifts: Sequence[float], alpha: float
) -> DataFrame:
    """Estimate power as the share of :func:`run_aa_tests` splits that are significant with each ``lift`` applied to group b.

    The lift is applied by scaling the mean and variance directly, so the unit-level data is not read again.
    """
    factor = 1 + col("lift")
    with_lift = splits.withColumn("lift", explode(lit(sorted(set(map(float, lifts))))))
    scaled = with_lift.withColumns(
        {"mean_b": col("mean_b") * factor, "var_b": col("var_b") * factor * factor}
    )
    significant = is_significant("p_value", alpha).cast("int")
    return (
        with_t_test(scaled, "a", "b")
        .groupBy("lift")
        .agg(F.count("*").alias("splits"), avg(significant).alias("power"))
    )


def bootstrap(
    units: DataFrame,
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    control: str | Column,
    by: Sequence[str] = (),
    num_replicates: int = 1000,
    confidence: float = 0.95,
    salt: str = "bootstrap",
    unit_col: str = "user_id",
) -> DataFrame:
    """Compute a percentile interval for each arm's difference from control in ``sum(numerator) / sum(denominator)``.

    Resampling is at the unit level, with Poisson(1) weights. For a difference of means, pass ``lit(1)`` as the
    denominator. Each arm needs at least two units, and replicates in which an arm has zero weight are skipped.
    """
    values = {
        "n": lit(1),
        "numerator": as_column(numerator),
        "denominator": as_column(denominator),
    }
    labelled = units.withColumn("_control", lit(control))
    sums = _compute_weighted_sums(
        labelled,
        unit_col,
        salt,
        values,
        [*by, "arm", "_control"],
        _make_poisson_weights_fn(num_replicates),
    )
    stats = {
        "n": F.sum("n").cast("bigint"),
        "ratio": safe_divide(F.sum("numerator"), F.sum("denominator")),
    }
    comparisons = aggregate_with_control(
        sums, stats, col("_control"), [*by, "replicate"]
    )
    difference = col("ratio_arm") - col("ratio_control")
    is_original = col("replicate") == 0
    resampled_difference = when(~is_original, difference)
    return (
        comparisons.groupBy(*by, "arm")
        .agg(
            F.max(when(is_original, col("n_control"))).alias("n_control"),
            F.max(when(is_original, col("n_arm"))).alias("n_arm"),
            F.max(when(is_original, difference)).alias("difference"),
            percentile(resampled_difference, (1 - confidence) / 2).alias("ci_low"),
            percentile(resampled_difference, (1 + confidence) / 2).alias("ci_high"),
        )
        .filter(both_have_min_size(2))
    )


def _compute_weighted_sums(
    units: DataFrame,
    unit_col: str,
    salt: str,
    values: Mapping[str, Column],
    by: Sequence[str],
    weights_fn: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Compute each value's weighted sum per group and ``replicate``, the column index in the ``weights_fn`` matrix."""
    names = list(values)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(float)
        for batch in batches:
            groups = batch["group"].dictionary_encode()
            seeds = batch["seed"].to_numpy().view(np.uint64)
            matrix = np.stack([batch[name].to_numpy() for name in names])
            for code, group in enumerate(groups.dictionary.to_pylist()):
                row_indices = np.flatnonzero(groups.indices.to_numpy() == code)
                for start in range(0, len(row_indices), _UNITS_PER_CHUNK):
                    chunk = row_indices[start : start + _UNITS_PER_CHUNK]
                    totals[group] += matrix[:, chunk] @ weights_fn(seeds[chunk]).astype(
                        np.float64
                    )
        for group, total in totals.items():
            replicate_ids = np.arange(total.shape[1], dtype=np.int32)
            yield pa.record_batch(
                [[group] * len(replicate_ids), replicate_ids, *total],
                names=["group", "replicate", *names],
            )

    prepared = units.select(
        (to_json(struct(*by)) if by else lit("")).alias("group"),
        xxhash64(lit(salt), *by, unit_col).alias("seed"),
        *[
            zero_if_null(value).cast("double").alias(name)
            for name, value in values.items()
        ],
    )
    schema = ", ".join(
        ["group string", "replicate int", *[f"{name} double" for name in names]]
    )
    partial_sums = prepared.mapInArrow(sum_partition, schema)
    sums = partial_sums.groupBy("group", "replicate").agg(
        *alias_columns({name: F.sum(name) for name in names})
    )
    keys = [from_json("group", units.select(*by).schema)[key].alias(key) for key in by]
    return sums.select(*keys, "replicate", *names)


def _generate_splitmix64(seeds: np.ndarray, count: int) -> np.ndarray:
    """Return the first ``count`` outputs of the SplitMix64 generator for each seed."""
    state = seeds[:, None] + np.arange(1, count + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return state ^ (state >> np.uint64(31))


def _make_split_weights_fn(num_splits: int) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that generates 0/1 weights for group a of every split, followed by those for group b."""

    def generate_weights(seeds: np.ndarray) -> np.ndarray:
        in_group_a = np.unpackbits(
            _generate_splitmix64(seeds, num_splits // 64 + 1).view(np.uint8),
            axis=1,
            count=num_splits,
        )
        return np.hstack([in_group_a, 1 - in_group_a])

    return generate_weights


def _make_poisson_weights_fn(num_replicates: int) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that generates Poisson(1) weights from 16 random bits each.

    Column 0 is all ones and represents the original sample.
    """
    cdf = np.cumsum([exp(-1) / factorial(count) for count in range(12)])
    weight_lookup = np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(
        np.uint8
    )

    def generate_weights(seeds: np.ndarray) -> np.ndarray:
        weights = weight_lookup.take(
            _generate_splitmix64(seeds, num_replicates // 4 + 1).view(np.uint16)
        )[:, : num_replicates + 1]
        weights[:, 0] = 1
        return weights

    return generate_weights
