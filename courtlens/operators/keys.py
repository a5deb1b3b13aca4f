"""Compact surrogate keys that replace long ids in repeatedly shuffled rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64


def compact_key(ids: DataFrame) -> Column:
    """Return a key expression that uniquely identifies each distinct row of ``ids``.

    Uses a 64-bit hash of the columns after checking for collisions, and falls back to a struct of the
    columns if any are found.
    """
    hash_key = xxhash64(*ids.columns)
    collisions = ids.distinct().groupBy(hash_key).count().filter(col("count") > 1)
    return hash_key if collisions.isEmpty() else struct(*ids.columns)
