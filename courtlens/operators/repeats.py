"""Duplicate key detection for data in which most keys are unique.

Keys are counted by their 64-bit hash, so the count shuffles sixteen bytes per key regardless of row width.
A hash collision can only cause a false positive, so callers that go on to compare the actual keys still
get exact results. The input is read twice and must not change between reads.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    spark_partition_id,
    when,
    xxhash64,
)

from courtlens.storage import snapshot

# A key with more rows than this is a hot key. Only a fixed number of the most frequent are broadcast; the
# rest go through the regular join, with the same result.
_HOT_KEY_THRESHOLD = 10_000
_MAX_BROADCAST_KEYS = 10_000


def mark_repeats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``repeats`` column: an upper bound on the key's row count, or null if the key is known to be unique.

    The counts are materialized, so Spark knows their size and broadcasts them if they are small. Otherwise
    it shuffles the rows. To avoid skew in that shuffle, rows with the hottest keys first get their count from
    a broadcast join and are then salted with their input partition id. Adaptive query execution alone could
    miss this skew, because it measures bytes and duplicate rows compress to almost nothing.
    """
    hashed = df.withColumn("_hash", xxhash64(*keys))
    duplicate_counts = snapshot(
        hashed.groupBy("_hash")
        .agg(count("*").alias("repeats"))
        .filter(col("repeats") > 1)
    )

    hot_keys = (
        duplicate_counts.filter(col("repeats") > _HOT_KEY_THRESHOLD)
        .orderBy(desc("repeats"))
        .limit(_MAX_BROADCAST_KEYS)
    )
    salted_key = when(col("_hot").isNull(), col("_hash")).otherwise(
        spark_partition_id()
    )
    return (
        hashed.join(
            broadcast(hot_keys.withColumnRenamed("repeats", "_hot")), "_hash", "left"
        )
        .withColumn("_hash", salted_key)
        .join(duplicate_counts, "_hash", "left")
        .withColumn("repeats", coalesce("_hot", "repeats"))
        .drop("_hash", "_hot")
    )


def filter_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply :func:`mark_repeats` and drop the rows whose key is known to be unique."""
    return mark_repeats(df, keys).filter(col("repeats").isNotNull())
