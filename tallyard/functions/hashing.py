"""Deterministic hashes, based on MD5 so that other systems can reproduce them."""

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, conv, lit, md5, substring, to_json

from tallyard.functions.columns import ColumnOrName, as_column

NUM_HASH_BUCKETS = 2**32


def hash_bucket(salt: Column, unit_id: ColumnOrName) -> Column:
    """Return a bucket in ``[0, NUM_HASH_BUCKETS)`` from the first eight hex digits of the MD5 of ``salt:unit_id``."""
    digest = md5(concat(salt, lit(":"), as_column(unit_id).cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")


def stable_id(*columns: ColumnOrName) -> Column:
    """Build a deterministic surrogate key from the columns. Changing any of their values changes the key."""
    return md5(
        to_json(array(*[as_column(column).cast("string") for column in columns]))
    )
