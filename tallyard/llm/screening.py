"""Join prefiltering with a single-hash Bloom filter, to rule out most non-matching rows before a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum number of 64-bit words in the bitmap, regardless of corpus size.
_BITMAP_WORDS = 1 << 20


def flag_candidate_rows(df: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Add a ``maybe`` column that is true for every row whose ``key`` is in ``lookup_keys``.

    False positives are possible, and are less likely with fewer lookup keys.
    """
    word_index = pmod(shiftright(xxhash64(key), 6), _BITMAP_WORDS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(xxhash64(key), 64).cast("int")
    )
    bitmap = lookup_keys.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    is_candidate = coalesce(col("bits").bitwiseAND(bit_mask) != 0, lit(False))
    joined = df.withColumn("word", word_index).join(broadcast(bitmap), "word", "left")
    return joined.select(*df.columns, is_candidate.alias("maybe"))
