"""Solve a sparse linear system and compute the diagonal of the matrix inverse, without forming the full inverse.

Low-degree states are eliminated in batches, which creates fill-in between their neighbours. Back substitution then
computes the inverse only on the transposed sparsity pattern, including fill-in; those entries depend on no others
(Erisman and Tinney, "On Computing Certain Elements of the Inverse of a Sparse Matrix", 1975). High-degree states are
eliminated last, once their degree has dropped, so the stored row count stays proportional to the number of entries.
Only the remaining core of high-degree states is fully inverted, using tiled inversion.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyard.functions.columns import build_struct, rows
from tallyard.functions.numbers import zero_if_null
from tallyard.operators.joins import enrich
from tallyard.operators.matrices import TILE_SIZE, invert_matrix
from tallyard.operators.ordering import SortedBlocks
from tallyard.operators.reshape import union_all
from tallyard.session import materialize

# Maximum fill-in for eliminating a state: the off-diagonal entry count of its row times that of its column.
MAX_FILL_IN = 400

# Index of an extra state whose column holds the right-hand side. Its column in the inverse is the negated solution.
_BORDER_INDEX = -1

_INDEX_ORDERS = (("row", "col"), ("col", "row"))

# Minimum number of tiles per dimension of the core, so that no single task holds the entire core.
_MIN_TILES = 3


def solve_with_diagonal(
    entries: DataFrame, rhs: DataFrame, max_fill_in: int = MAX_FILL_IN
) -> DataFrame:
    """Return each ``state`` with its ``diagonal`` entry of the inverse and its ``solution`` for the right-hand side.

    ``entries`` holds ``(row, col, value)`` of a diagonally dominant matrix with states numbered from 0; duplicate
    entries are summed. ``rhs`` has a ``value`` for every ``row``. ``max_fill_in`` does not affect the result.
    """
    border = lit(_BORDER_INDEX).cast("bigint")
    # Explicit zeros in the border row make back substitution compute the border column of the inverse.
    border_col = build_struct(row="row", col=border, value="value")
    border_row = build_struct(row=border, col="row", value=lit(0.0))
    corner = (
        entries.sparkSession.range(1, numPartitions=1)
        .select(border, border, lit(1))
        .toDF("row", "col", "value")
    )
    matrix = materialize(
        _sum_duplicate_entries(
            union_all([entries, rhs.select(rows(border_col, border_row)), corner])
        )
    )
    pivot_batches = []
    while not (
        candidates := materialize(
            _find_pivot_candidates(matrix, max_fill_in, seed=len(pivot_batches))
        )
    ).isEmpty():
        pivot_batches.append(materialize(_select_independent_set(candidates)))
        matrix = materialize(_compute_schur_complement(matrix, pivot_batches[-1]))

    inverse_parts = [_invert_core(matrix)]
    for pivots in reversed(pivot_batches):
        inverse_parts.append(
            materialize(_back_substitute(pivots, union_all(inverse_parts)))
        )
    row = F.col("row")
    col = F.col("col")
    value = F.col("value")
    result_entries = union_all(inverse_parts).filter(
        (row != _BORDER_INDEX) & col.isin(row, _BORDER_INDEX)
    )
    return result_entries.groupBy(row.alias("state")).agg(
        F.sum(when(col == row, value)).alias("diagonal"),
        F.sum(when(col == _BORDER_INDEX, -value)).alias("solution"),
    )


def _sum_duplicate_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("row", "col").agg(
        F.sum(F.col("value").cast("double")).alias("value")
    )


def _find_pivot_candidates(matrix: DataFrame, max_fill_in: int, seed: int) -> DataFrame:
    """Return the states whose fill-in is at most ``max_fill_in``.

    Each has its ``pivot``, its off-diagonal column (``down``) and row (``across``) entries, and a ``priority``.
    """
    endpoint_structs = [
        build_struct(state=state, other=other, is_across=lit(state == "row"))
        for state, other in _INDEX_ORDERS
    ]
    endpoints = matrix.select("value", rows(*endpoint_structs))
    is_off_diagonal = F.col("state") != F.col("other")
    is_col_entry = is_off_diagonal & ~F.col("is_across")
    is_row_entry = is_off_diagonal & F.col("is_across")
    fill_costs = endpoints.groupBy("state").agg(
        (count_if(is_col_entry) * count_if(is_row_entry)).alias("fill")
    )
    candidates = fill_costs.filter(
        (F.col("fill") <= max_fill_in) & (F.col("state") != _BORDER_INDEX)
    )
    entry = struct("other", "value")
    return (
        enrich(endpoints, candidates, ["state"], "inner")
        .groupBy("state", "fill")
        .agg(
            F.max(when(~is_off_diagonal, F.col("value"))).alias("pivot"),
            collect_list(when(is_col_entry, entry)).alias("down"),
            collect_list(when(is_row_entry, entry)).alias("across"),
        )
        .withColumn(
            "priority",
            build_struct(fill="fill", draw=xxhash64(lit(seed), "state"), state="state"),
        )
    )


def _select_independent_set(candidates: DataFrame) -> DataFrame:
    """Select candidates with a smaller ``priority`` value than all neighbouring candidates, so no two are adjacent."""
    neighbour_priorities = candidates.select(
        "priority", explode(concat("down.other", "across.other")).alias("state")
    )
    min_priorities = neighbour_priorities.groupBy("state").agg(
        F.min("priority").alias("rival")
    )
    pivots = candidates.join(min_priorities, "state", "left").filter(
        "rival IS NULL OR priority < rival"
    )
    return pivots.select("state", "pivot", "down", "across")


def _get_paths_through_pivots(pivots: DataFrame) -> DataFrame:
    """Return each ``source`` -> pivot -> ``target`` path, with its incoming (``into``) and outgoing (``out_of``) values."""
    incoming_edges = pivots.select(
        "state", "pivot", "across", inline("down").alias("source", "into")
    )
    return incoming_edges.select(
        "state", "pivot", "source", "into", inline("across").alias("target", "out_of")
    )


def _compute_schur_complement(matrix: DataFrame, pivots: DataFrame) -> DataFrame:
    """Compute the Schur complement. Entries in the pivot rows and columns are removed using null-valued tombstones."""
    fill_in = build_struct(
        row="source",
        col="target",
        value=-F.col("into") * F.col("out_of") / F.col("pivot"),
    )
    tombstones = concat(
        array(build_struct(row="state", col="state")),
        transform("down.other", lambda other: build_struct(row=other, col="state")),
        transform("across.other", lambda other: build_struct(row="state", col=other)),
    )
    terms = union_all(
        [
            matrix,
            _get_paths_through_pivots(pivots).select(rows(fill_in)),
            pivots.select(inline(tombstones)),
        ]
    )
    sum_or_null = when(count("value") == count("*"), F.sum("value"))
    return (
        terms.groupBy("row", "col")
        .agg(sum_or_null.alias("value"))
        .filter("value IS NOT NULL")
    )


def _invert_core(core: DataFrame) -> DataFrame:
    """Return the core's inverse on its transposed sparsity pattern. The core is often just the border's diagonal 1."""
    states = core.filter("row = col").select(F.col("row").alias("state"))
    size = states.count()
    if size == 1:
        return core
    sorted_states = SortedBlocks.of(states, (), ["state"]).with_sums(
        lit(1), "number", "all"
    )
    state_indices = materialize(sorted_states.frame.drop("all"))
    for axis, _ in _INDEX_ORDERS:
        core = materialize(
            enrich(core, state_indices.toDF(axis, f"{axis}_number"), [axis], "inner")
        )
    reindexed = core.select("row_number", "col_number", "value").toDF(
        "row", "col", "value"
    )
    inverse = invert_matrix(
        reindexed, size, min(TILE_SIZE, -(-size // _MIN_TILES))
    ).toDF("col_number", "row_number", "opposite")
    with_inverse = core.join(inverse, ["row_number", "col_number"], "left")
    return materialize(
        with_inverse.select(
            rows(build_struct(row="col", col="row", value=zero_if_null("opposite")))
        )
    )


def _back_substitute(pivots: DataFrame, partial_inverse: DataFrame) -> DataFrame:
    """Compute the inverse entries in the pivot rows and columns from the known entries between their neighbours."""
    transposed_inverse = partial_inverse.select("row", "col", "value").toDF(
        "target", "source", "back"
    )
    paths = enrich(
        _get_paths_through_pivots(pivots), transposed_inverse, ["source", "target"]
    )
    inverse_value = zero_if_null("back")
    lower_factor = F.col("into") / F.col("pivot")
    upper_factor = F.col("out_of") / F.col("pivot")
    terms = rows(
        build_struct(row="state", col="source", value=-upper_factor * inverse_value),
        build_struct(row="target", col="state", value=-inverse_value * lower_factor),
        build_struct(
            row="state", col="state", value=upper_factor * inverse_value * lower_factor
        ),
    )
    pivot_reciprocals = pivots.select(
        rows(build_struct(row="state", col="state", value=1 / F.col("pivot")))
    )
    return _sum_duplicate_entries(paths.select(terms).union(pivot_reciprocals))
