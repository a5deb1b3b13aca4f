"""Helpers for tracking keys in Spark's state store.

All state is held in aggregations. Unlike ``dropDuplicates`` and stream-stream joins, they partially
aggregate before the shuffle, so a heavily duplicated key shuffles only one row per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, unix_seconds

from courtlens.functions.times import HOUR, period


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add the micro-batch start time as ``batch_time``. Spark restores this value when it replays the batch."""
    return stream.withColumn("batch_time", current_timestamp())


def arrival_aggregates() -> list[Column]:
    """Return aggregates over ``batch_time``: the ``first_hour`` in which a key arrived, and whether it ``is_new``.

    ``first_hour`` never changes, so a table sorted by it can look up an existing key without a full scan.
    Neither depends on the order in which stored and new rows are merged, which changes when Spark spills.
    """
    first_seen = F.min("batch_time")
    return [
        period(unix_seconds(first_seen), HOUR).alias("first_hour"),
        (first_seen == F.max("batch_time")).alias("is_new"),
    ]


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives. Requires update output mode."""
    aggregated = (
        with_batch_time(stream).groupBy(*stream.columns).agg(*arrival_aggregates())
    )
    return aggregated.filter("is_new").select(*stream.columns)
