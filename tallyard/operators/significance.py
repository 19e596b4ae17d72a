"""Statistical tests implemented as grouped aggregations.

``units`` has one row per independent unit and an ``arm`` column. ``control`` is the control arm's name,
or a column containing it. Each test returns one row per ``by`` group and treatment arm.
Tests are two-sided, differences are arm minus control, and undefined statistics are null.
"""

from collections.abc import Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    exp,
    explode,
    kurtosis,
    least,
    lit,
    row_number,
    signum,
    size,
    skewness,
    sqrt,
    struct,
    when,
)

from tallyard.functions.columns import ColumnOrName, as_column, alias_columns
from tallyard.functions.numbers import (
    widen_to_decimal,
    zero_if_null,
    positive_or_null,
    safe_divide,
    sample_variance,
    has_multiple_values,
)
from tallyard.functions.tails import (
    chi_square_p_value,
    f_test_p_value,
    normal_two_sided_p_value,
    t_two_sided_p_value,
)
from tallyard.operators.joins import join_group_stats
from tallyard.operators.ordering import SortedBlocks
from tallyard.operators.quantiles import compute_quantiles

# Pearson's chi-square approximation is unreliable for cells with a lower expected count.
_MIN_EXPECTED_COUNT = 5

_SIDES = ("control", "arm")


def is_control(control: str | Column) -> Column:
    """Return whether a row belongs to the control arm."""
    return col("arm") == lit(control)


def critical_z(alpha: float, power: float = 0.5) -> float:
    """Return the minimum detectable effect at the given power, in standard errors, rounded to six decimals."""
    return round(NormalDist().inv_cdf(1 - alpha / 2) + NormalDist().inv_cdf(power), 6)


def moments(value: ColumnOrName) -> dict[str, Column]:
    """Return aggregate expressions for the count, mean and sample variance that a t-test needs for each sample."""
    return {
        "n": count(value),
        "mean": safe_divide(F.sum(value), count(value)),
        "var": sample_variance(value),
    }


def aggregate_with_control(
    units: DataFrame,
    aggregates: Mapping[str, Column],
    control: str | Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by arm and pair each treatment's results (``<name>_arm``) with the control's (``<name>_control``)."""
    arm_stats = units.groupBy(*by, "arm", is_control(control).alias("is_control")).agg(
        *alias_columns(aggregates)
    )
    return (
        arm_stats.withColumn(
            "control",
            F.max(when(col("is_control"), struct(*aggregates))).over(
                Window.partitionBy(*by)
            ),
        )
        .filter(~col("is_control") & col("control").isNotNull())
        .select(
            *by,
            "arm",
            *[col("control")[name].alias(f"{name}_control") for name in aggregates],
            *[col(name).alias(f"{name}_arm") for name in aggregates],
        )
    )


def pair_groups(group_stats: DataFrame, label_col: str, by: Sequence[str]) -> DataFrame:
    """Self-join one-row group summaries into pairs suffixed ``_a`` and ``_b``, where ``_a`` has the lower label."""
    non_key_cols = [column for column in group_stats.columns if column not in by]
    a, b = (
        group_stats.withColumnsRenamed(
            {column: f"{column}_{side}" for column in non_key_cols}
        )
        for side in "ab"
    )
    return a.join(b, list(by)).filter(col(f"{label_col}_a") < col(f"{label_col}_b"))


def with_t_test(
    paired_stats: DataFrame,
    a: str = "control",
    b: str = "arm",
    equal_var: bool | Column = False,
) -> DataFrame:
    """Add difference, std_error, t, df and p_value from the ``n_``, ``mean_`` and ``var_`` columns of two samples.

    Uses Welch's t-test, or Student's where ``equal_var`` is true.
    """
    n_a, n_b = (col(f"n_{side}").cast("double") for side in (a, b))
    var_a = col(f"var_{a}")
    var_b = col(f"var_{b}")
    se_sq_a = safe_divide(var_a, n_a)
    se_sq_b = safe_divide(var_b, n_b)
    welch_dof = safe_divide(
        F.pow(se_sq_a + se_sq_b, 2),
        safe_divide(F.pow(se_sq_a, 2), n_a - 1)
        + safe_divide(F.pow(se_sq_b, 2), n_b - 1),
    )
    pooled_se_sq = safe_divide(
        (n_a - 1) * var_a + (n_b - 1) * var_b, n_a + n_b - 2
    ) * safe_divide(n_a + n_b, n_a * n_b)
    use_pooled = lit(equal_var)
    return (
        paired_stats.withColumns(
            {
                "difference": col(f"mean_{b}") - col(f"mean_{a}"),
                "std_error": sqrt(
                    when(use_pooled, pooled_se_sq).otherwise(se_sq_a + se_sq_b)
                ),
            }
        )
        .withColumns(
            {
                "t": safe_divide("difference", "std_error"),
                "df": when(
                    col("std_error") > 0,
                    when(use_pooled, n_a + n_b - 2).otherwise(welch_dof),
                ),
            }
        )
        .withColumn("p_value", t_two_sided_p_value("t", "df"))
    )


def with_z_test(
    paired_stats: DataFrame, a: str = "control", b: str = "arm"
) -> DataFrame:
    """Add each sample's ``rate_``, the difference, pooled z and p_value from the ``n_`` and ``hits_`` columns."""
    n_a, n_b = (col(f"n_{side}").cast("double") for side in (a, b))
    pooled_rate = safe_divide(col(f"hits_{a}") + col(f"hits_{b}"), n_a + n_b)
    return (
        paired_stats.withColumns(
            {
                f"rate_{side}": safe_divide(f"hits_{side}", f"n_{side}")
                for side in (a, b)
            }
        )
        .withColumn("difference", col(f"rate_{b}") - col(f"rate_{a}"))
        .withColumn(
            "z",
            safe_divide(
                "difference",
                sqrt(
                    pooled_rate * (1 - pooled_rate) * safe_divide(n_a + n_b, n_a * n_b)
                ),
            ),
        )
        .withColumn("p_value", normal_two_sided_p_value("z"))
    )


def both_have_min_size(min_size: int, a: str = "control", b: str = "arm") -> Column:
    """Return whether both samples have at least ``min_size`` units."""
    return least(f"n_{a}", f"n_{b}") >= min_size


def t_test(
    units: DataFrame,
    value: ColumnOrName,
    control: str | Column,
    by: Sequence[str] = (),
    equal_var: bool = False,
) -> DataFrame:
    """Run a two-sample t-test, skipping comparisons where the arm or the control has fewer than two values."""
    paired_stats = aggregate_with_control(units, moments(value), control, by)
    return with_t_test(paired_stats.filter(both_have_min_size(2)), equal_var=equal_var)


def clustered_t_test(
    clusters: DataFrame,
    total_col: str,
    size_col: str,
    control: str | Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compare per-member means in a cluster-randomized experiment, where only the clusters are independent.

    ``clusters`` has one row per cluster, with its member count and integer total. Standard errors come from the
    residual between each cluster's total and the total predicted by its arm's mean. Both arms need at least two
    clusters, reported in the ``groups_`` columns.
    """
    arm_totals = clusters.groupBy(*by, "arm").agg(
        F.sum(total_col).alias("_total"), F.sum(size_col).alias("_size")
    )
    residual = safe_divide(
        widen_to_decimal(total_col) * col("_size")
        - widen_to_decimal(size_col) * col("_total"),
        "_size",
    )
    num_clusters = count("*")
    num_members = F.sum(size_col)
    # Scale so that dividing by the cluster count gives the variance of the mean, as for independent units.
    variance = safe_divide(F.sum(F.pow(residual, 2)), num_clusters - 1) * F.pow(
        num_clusters / num_members, 2
    )
    aggregates = {
        "n": num_clusters,
        "members": num_members,
        "mean": safe_divide(F.sum(total_col), num_members),
        "var": variance,
    }
    paired_stats = aggregate_with_control(
        join_group_stats(clusters, arm_totals, [*by, "arm"]), aggregates, control, by
    ).filter(both_have_min_size(2))
    renames = {
        f"{old}_{side}": f"{new}_{side}"
        for old, new in (("n", "groups"), ("members", "n"))
        for side in _SIDES
    }
    return with_t_test(paired_stats).withColumnsRenamed(renames)


def proportion_test(
    units: DataFrame,
    success: ColumnOrName,
    control: str | Column,
    by: Sequence[str] = (),
    alpha: float = 0.05,
) -> DataFrame:
    """Compare success rates with a pooled z-test, adding an unpooled confidence interval for the difference."""
    paired_stats = aggregate_with_control(
        units, {"n": count("*"), "hits": count_if(success)}, control, by
    )
    se_sq_control, se_sq_arm = (
        col(f"rate_{side}") * (1 - col(f"rate_{side}")) / col(f"n_{side}")
        for side in ("control", "arm")
    )
    margin = critical_z(alpha) * sqrt(se_sq_control + se_sq_arm)
    return with_z_test(paired_stats).withColumns(
        {"ci_low": col("difference") - margin, "ci_high": col("difference") + margin}
    )


def mann_whitney(
    units: DataFrame, value: ColumnOrName, control: str | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Run a Mann-Whitney U test using the normal approximation with tie and continuity corrections.

    ``u`` counts the pairs in which the arm's value exceeds the control's, with ties counting as half, and
    ``superiority`` is ``u`` as a fraction of all pairs. To avoid a cross join, ``u`` is computed from cumulative
    counts over the distinct values. ``units`` is read twice.
    """
    observed = units.filter(as_column(value).isNotNull())
    treatment_arms = (
        observed.filter(~is_control(control))
        .groupBy(*by)
        .agg(collect_set("arm").alias("rivals"))
    )
    value_counts = observed.groupBy(
        *by,
        "arm",
        is_control(control).alias("is_control"),
        as_column(value).alias("value"),
    ).count()
    comparison_arms = when(col("is_control"), col("rivals")).otherwise(array("arm"))
    pooled_counts = (
        join_group_stats(value_counts, treatment_arms, by)
        .withColumn("arm", explode(comparison_arms))
        .groupBy(*by, "arm", "value")
        .agg(
            zero_if_null(F.sum(when(col("is_control"), col("count")))).alias(
                "in_control"
            ),
            zero_if_null(F.sum(when(~col("is_control"), col("count")))).alias("in_arm"),
        )
    )
    blocks = SortedBlocks.of(pooled_counts, [*by, "arm"], ["value"])
    ranked = blocks.with_sums(
        col("in_control"), before="beaten", total="n_control"
    ).frame
    tie_count = widen_to_decimal(col("in_control") + col("in_arm"))
    rank_stats = ranked.groupBy(*by, "arm", "n_control").agg(
        F.sum("in_arm").alias("n_arm"),
        (
            F.sum(
                widen_to_decimal("in_arm") * (2 * col("beaten") + col("in_control"))
            ).cast("double")
            / 2
        ).alias("u"),
        F.sum(tie_count * tie_count * tie_count).alias("tied_cubes"),
    )
    n = widen_to_decimal(col("n_control") + col("n_arm"))
    num_pairs = col("n_control").cast("double") * col("n_arm")
    u_stddev = sqrt(
        num_pairs / 12 * safe_divide(n * n * n - col("tied_cubes"), n * (n - 1))
    )
    u_centered = col("u") - num_pairs / 2
    return (
        rank_stats.filter(both_have_min_size(1))
        .withColumns(
            {
                "superiority": safe_divide("u", num_pairs),
                "z": safe_divide(u_centered - signum(u_centered) / 2, u_stddev),
            }
        )
        .withColumn("p_value", normal_two_sided_p_value("z"))
        .drop("tied_cubes")
    )


def chi_square(
    df: DataFrame, row: str, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run Pearson's chi-square test of independence on two categorical columns, without continuity correction.

    Null is treated as a category, and empty cells are included. Returns one row per group with ``n``, ``df``,
    ``chi_square``, ``p_value``, ``cramers_v`` and ``sparse_cells``, the number of cells with an expected count below 5.
    """
    observed = col("count")
    row_window = Window.partitionBy(*by, row)
    column_window = Window.partitionBy(*by, column)
    cells = (
        df.groupBy(*by, row, column)
        .count()
        .withColumn("n", F.sum(observed).over(Window.partitionBy(*by)))
    )
    cells = cells.withColumns(
        {
            "row_total": F.sum(observed).over(row_window),
            "opens_row": row_number().over(row_window.orderBy(column)) == 1,
            "column_total": F.sum(observed).over(column_window),
            "opens_column": row_number().over(column_window.orderBy(row)) == 1,
        }
    )
    n = col("n")
    marginal_product = widen_to_decimal("row_total") * col("column_total")
    expected = safe_divide(marginal_product, n)
    # An empty cell contributes exactly its expected count, and the expected counts of all cells sum to n.
    empty_cell_term = safe_divide(widen_to_decimal(n) * n - F.sum(marginal_product), n)
    table_stats = cells.groupBy(*by, "n").agg(
        (F.sum(F.pow(observed - expected, 2) / expected) + empty_cell_term).alias(
            "statistic"
        ),
        collect_list(when(col("opens_row"), col("row_total"))).alias("row_totals"),
        collect_list(when(col("opens_column"), col("column_total"))).alias(
            "column_totals"
        ),
    )

    def add_sparse_cells(acc: Column, row_total: Column) -> Column:
        return acc + size(
            F.filter(
                "column_totals",
                lambda total: widen_to_decimal(row_total) * total
                < _MIN_EXPECTED_COUNT * n,
            )
        )

    row_dof = size("row_totals") - 1
    column_dof = size("column_totals") - 1
    statistic = when(row_dof * column_dof > 0, col("statistic"))
    return table_stats.select(
        *by,
        "n",
        (row_dof * column_dof).alias("df"),
        statistic.alias("chi_square"),
        chi_square_p_value(statistic, row_dof * column_dof).alias("p_value"),
        sqrt(safe_divide(statistic, n * least(row_dof, column_dof))).alias("cramers_v"),
        aggregate("row_totals", lit(0).cast("bigint"), add_sparse_cells).alias(
            "sparse_cells"
        ),
    )


def check_assumptions(
    units: DataFrame, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Test for normality within each arm (Jarque-Bera) and for equal variance across arms (Brown-Forsythe).

    ``units`` is read twice: once for the arm medians and once for the deviations from them.
    """
    arm_keys = [*by, "arm"]
    with_medians = join_group_stats(
        units, compute_quantiles(units, value, {"median": 0.5}, arm_keys), arm_keys
    )
    arm_stats = with_medians.groupBy(*arm_keys).agg(
        *alias_columns(moments(F.abs(col(value) - col("median")))),
        when(has_multiple_values(value), skewness(value)).alias("skewness"),
        when(has_multiple_values(value), kurtosis(value)).alias("excess_kurtosis"),
    )
    n, mean = col("n"), col("mean")
    group_window = Window.partitionBy(*by)
    arm_stats = arm_stats.withColumns(
        {
            "df_between": count("*").over(group_window) - 1,
            "df_within": F.sum(n - 1).over(group_window),
            "grand_mean": safe_divide(
                F.sum(n * mean).over(group_window), F.sum(n).over(group_window)
            ),
        }
    )
    mean_sq_between = safe_divide(
        F.sum(n * F.pow(mean - col("grand_mean"), 2)).over(group_window), "df_between"
    )
    mean_sq_within = safe_divide(
        F.sum((n - 1) * col("var")).over(group_window), "df_within"
    )
    jarque_bera = n / 6 * (F.pow("skewness", 2) + F.pow("excess_kurtosis", 2) / 4)
    return arm_stats.withColumn(
        "brown_forsythe", safe_divide(mean_sq_between, positive_or_null(mean_sq_within))
    ).select(
        *arm_keys,
        "n",
        "skewness",
        "excess_kurtosis",
        jarque_bera.alias("jarque_bera"),
        exp(-jarque_bera / 2).alias("p_normal"),
        "brown_forsythe",
        f_test_p_value("brown_forsythe", "df_between", "df_within").alias(
            "p_equal_variance"
        ),
    )
