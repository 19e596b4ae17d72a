"""Skew-aware joins for data dominated by a hot key, such as a shared guest account."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tallyard.functions.columns import ColumnOrName
from tallyard.session import (
    estimate_size_bytes,
    min_task_count,
    fits_broadcast,
    materialize,
    plan_hash,
    shuffle_partitions,
)

# Together with the key, this column determines a row's partition in a salted table.
SALT_COLUMN = "key_piece"

# Target rows per task for a salted table. A task's hash tables and sorts hold all of its rows at once.
_TASK_ROWS = 400_000

# Target size of one salt bucket of a hot key, as a fraction of the mean partition size.
_TASK_SHARE_PER_SALT = 1 / 8

# Hot key detection samples this fraction of the rows or this many bytes of keys, whichever is larger. The sample affects
# only the partitioning, never the result.
_SAMPLED_SHARE, _SAMPLED_BYTES = 0.01, 1 << 18
_FEWEST_HOT_ROWS, _FEWEST_DRAWN = 100, 5

# Minimum task count for a salted join, so that a hot key is split even with few shuffle partitions.
_MIN_SALTED_TASKS = 20

# Row counts and most frequent keys of recent tables, keyed by plan hash, size and the number of keys requested.
_KEY_STATS_CACHE_SIZE = 64
_key_stats_cache: dict[tuple[int, int, int], tuple[float, dict[int, float]]] = {}


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    non_null_keys: Sequence[str] = (),
) -> DataFrame:
    """Join with null-safe equality, for groups such as the null channel. Join keys appear once in the output.

    Additional ``non_null_keys`` use plain equality, which lets Spark reuse an existing partitioning by them.
    """
    right_aliases = {key: f"_right_{key}" for key in (*on, *non_null_keys)}
    conditions = [col(key).eqNullSafe(col(right_aliases[key])) for key in on]
    conditions += [col(key) == col(right_aliases[key]) for key in non_null_keys]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def hot_keys(
    facts: DataFrame, on: Sequence[str], weight: str | None = None
) -> dict[int, float]:
    """Find the keys that would fill at least a quarter of a partition, as a mapping of key hash to share of rows.

    There are at most four per shuffle partition. Detection takes one scan of the key columns, and the result is
    cached for later joins of the same table. For pre-aggregated counts per key, ``weight`` names the count column.
    """
    max_keys = _max_hot_keys(facts)
    _, shares = _estimate_key_stats(facts, on, max_keys, weight)
    return {
        key_hash: share for key_hash, share in shares.items() if share >= 1 / max_keys
    }


def _max_hot_keys(facts: DataFrame) -> int:
    return 4 * shuffle_partitions(facts.sparkSession)


def _find_large_keys(df: DataFrame, key: str) -> dict[int, float]:
    """Find the keys that would fill at least a quarter of a task, regardless of share, in the format of :func:`hot_keys`."""
    max_keys = _max_hot_keys(df)
    min_rows = _TASK_ROWS / 4
    row_count, shares = _estimate_key_stats(df, [key], max_keys)
    may_be_truncated = (
        len(shares) == max_keys and min(shares.values()) * row_count >= min_rows
    )
    if may_be_truncated:
        row_count, shares = _estimate_key_stats(
            df, [key], math.ceil(row_count / min_rows)
        )
    return {
        key_hash: share
        for key_hash, share in shares.items()
        if share * row_count >= min_rows
    }


def _estimate_key_stats(
    facts: DataFrame, on: Sequence[str], max_keys: int, weight: str | None = None
) -> tuple[float, dict[int, float]]:
    """Estimate a table's row count and the shares of its ``max_keys`` most frequent keys, keyed by hash."""
    keys = facts.select(
        xxhash64(*on).alias("key"), (col(weight) if weight else lit(1)).alias("rows")
    )
    size_bytes = estimate_size_bytes(keys)
    cache_key = plan_hash(keys), size_bytes, max_keys
    stats = _key_stats_cache.get(cache_key)
    if stats is None:
        sample_fraction = (
            1.0
            if weight
            else max(_SAMPLED_SHARE, _SAMPLED_BYTES / max(size_bytes, _SAMPLED_BYTES))
        )
        # The rollup's grand total has the highest count and a null key, so it sorts first.
        counts = (
            keys.sample(sample_fraction, seed=0)
            .rollup("key")
            .agg(F.sum("rows").alias("rows"))
        )
        (_, total), *top_keys = counts.orderBy(desc("rows"), "key").take(
            max_keys + 1
        ) or [(None, 0)]
        min_count = max(_FEWEST_HOT_ROWS * sample_fraction, _FEWEST_DRAWN)
        stats = total / sample_fraction, {
            key_hash: count / total
            for key_hash, count in top_keys
            if count >= min_count
        }
        if len(_key_stats_cache) >= _KEY_STATS_CACHE_SIZE:
            _key_stats_cache.clear()
        _key_stats_cache[cache_key] = stats
    return stats


def has_hot_key(facts: DataFrame, on: Sequence[str]) -> Column:
    """Return a predicate matching the rows whose key is one of the table's :func:`hot_keys`."""
    return xxhash64(*on).isin(list(hot_keys(facts, on)))


@dataclass(frozen=True)
class SaltedLayout:
    """A salted partitioning by ``key``. ``hashes`` identifies the hot keys and ``pieces`` holds their salt counts.

    All other keys get salt 0, and duplicate rows always get the same salt. The layout is stored in the metadata of the
    table's ``SALT_COLUMN``. As long as the table keeps that column and its key, joins and aggregations by the key can
    run without reshuffling its rows.
    """

    key: str
    hashes: list[int]
    pieces: list[int]

    @classmethod
    def planned(cls, df: DataFrame, key: str, partitions: int) -> SaltedLayout:
        """Plan a layout that distributes a table evenly over the given number of partitions."""
        shares = hot_keys(df, [key]) | _find_large_keys(df, key)
        return cls(
            key,
            list(shares),
            [
                math.ceil(share * partitions / _TASK_SHARE_PER_SALT)
                for share in shares.values()
            ],
        )

    @classmethod
    def of(cls, df: DataFrame) -> SaltedLayout | None:
        """Read the layout from a table's salt column metadata, if present."""
        layout_json = (
            df.schema[SALT_COLUMN].metadata.get("split")
            if SALT_COLUMN in df.columns
            else None
        )
        return cls(**json.loads(layout_json)) if layout_json else None

    @property
    def piece_count(self) -> Column:
        """The number of salt values for a row's key."""
        return _lookup_by_key_hash(xxhash64(self.key), self.hashes, self.pieces)

    def marked(self, salt: Column) -> Column:
        """Alias ``salt`` as the salt column, with this layout in its metadata."""
        return salt.alias(SALT_COLUMN, metadata={"split": json.dumps(asdict(self))})

    def applied(self, df: DataFrame, *salt_by: ColumnOrName) -> DataFrame:
        """Add the salt column, derived from a hash of the ``salt_by`` columns."""
        return df.select("*", self.marked(pmod(F.hash(*salt_by), self.piece_count)))


def estimate_task_count(df: DataFrame, key: str) -> int:
    """Estimate the task count needed to bound the rows per task, reusing the row count from hot key detection."""
    row_count, _ = _estimate_key_stats(df, [key], _max_hot_keys(df))
    return max(math.ceil(row_count / _TASK_ROWS), min_task_count(df.sparkSession))


def repartition_with_salt(df: DataFrame, key: str, *salt_by: ColumnOrName) -> DataFrame:
    """Repartition a table by a :class:`SaltedLayout` on ``key``. Takes one shuffle, or none if it already has that layout.

    Larger tables get more partitions rather than larger ones. Adaptive query execution would size them by compressed
    bytes, which greatly underestimates the memory used by narrow rows.
    """
    if (existing_layout := SaltedLayout.of(df)) and existing_layout.key == key:
        return df
    num_tasks = estimate_task_count(df, key)
    layout = SaltedLayout.planned(
        df, key, max(num_tasks, shuffle_partitions(df.sparkSession))
    )
    return layout.applied(df.drop(SALT_COLUMN), *salt_by).repartition(
        num_tasks, key, SALT_COLUMN
    )


def enrich(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    raw_facts: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Join a dimension's columns to facts, or keep the facts with (``semi``) or without (``anti``) a match.

    The dimension should have one or a few rows per key. If it is small enough, Spark broadcasts it. Otherwise both sides
    are shuffled, with each hot key salted in proportion to its share, and the join scans the facts once. When ``facts``
    is the output of a shuffle, pass its stored source table as ``raw_facts`` to detect hot keys there instead. Stored
    counts per key also work, with the count column as ``weight``. If the facts already have a :class:`SaltedLayout` on
    the join key, only the dimension is shuffled.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"how must be 'inner', 'left', 'semi' or 'anti', not {how!r}")
    if any(dict(facts.dtypes)[key] != dict(dimension.dtypes)[key] for key in on):
        raise TypeError(f"the keys {list(on)} must have the same types on both sides")
    can_broadcast = fits_broadcast(dimension)
    layout = SaltedLayout.of(facts)
    if layout and [layout.key] == list(on) and not can_broadcast:
        replicated_dimension = dimension.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), layout.piece_count - 1))
        )
        return _join(facts, replicated_dimension, on, how, null_safe, SALT_COLUMN)
    shares = (
        {}
        if can_broadcast
        else hot_keys(facts if raw_facts is None else raw_facts, on, weight)
    )
    if not shares:
        return _join(facts, dimension, on, how, null_safe)

    key_hash = xxhash64(*on)
    num_tasks = max(shuffle_partitions(facts.sparkSession), _MIN_SALTED_TASKS)
    num_salts = _lookup_by_key_hash(
        key_hash,
        list(shares),
        [math.ceil(num_tasks * min(4 * share, 1)) for share in shares.values()],
    )

    def partition_by_salt(df: DataFrame, salt: Column) -> DataFrame:
        partition_id = ((pmod(key_hash, num_tasks) + col("_task")) % num_tasks).cast(
            "int"
        )
        return (
            df.withColumn("_task", salt)
            .withColumn("_task", partition_id)
            .repartitionById(num_tasks, "_task")
        )

    # Hashing the numeric columns spreads a key confined to one input partition, and the partition id spreads exact
    # duplicates. Unlike a random salt, both are deterministic across task retries.
    numeric_cols = [
        field.name.replace("`", "``")
        for field in facts.schema
        if isinstance(field.dataType, NumericType)
    ]
    salt_hash = (
        F.hash(key_hash, *[f"`{name}`" for name in numeric_cols]).cast("bigint")
        + spark_partition_id()
    )
    salted_facts = partition_by_salt(
        facts,
        when(key_hash.isin(list(shares)), pmod(salt_hash, num_salts)).otherwise(0),
    )
    replicated_dimension = partition_by_salt(
        dimension, explode(sequence(lit(0), num_salts - 1))
    )
    return _join(salted_facts, replicated_dimension, on, how, null_safe, "_task").drop(
        "_task"
    )


def join_group_stats(
    rows: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join group-level statistics, such as a threshold, to every row. They are null for groups not in ``summary``.

    Unlike a window function, this never collects a whole group in one task. Without ``by``, the summary
    must be a single row, which is added to every row.
    """
    if by:
        return enrich(rows, materialize(summary), by, null_safe=True)
    return rows.withColumn("_summary", scalar(summary, struct("*"))).select(
        *rows.columns, "_summary.*"
    )


def scalar(summary: DataFrame, value: Column) -> Column:
    """Build a scalar subquery from a value of a single-row table or an aggregate of any table."""
    return summary.select(value).scalar()


def _lookup_by_key_hash(key: Column, hashes: list[int], numbers: list[int]) -> Column:
    """Map a key hash to its entry in ``numbers``, defaulting to 1."""
    if not hashes:
        return lit(1)
    return when(
        key.isin(hashes), map_from_arrays(lit(hashes), lit(numbers))[key]
    ).otherwise(1)


def _join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    null_safe: bool,
    *extra_keys: str,
) -> DataFrame:
    return (
        join_null_safe(left, right, on, how, extra_keys)
        if null_safe
        else left.join(right, [*on, *extra_keys], how)
    )
