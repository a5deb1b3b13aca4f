"""Skew-resistant joins and prefix sums that stay distributed when one key accounts for most rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
)

from courtlens.storage import snapshot

# A key is hot if it has more than 1 / MAX_HOT_KEYS of all rows, so there are always fewer hot keys than this.
MAX_HOT_KEYS = 10_000
# Maximum number of narrow rows to broadcast (tens of megabytes).
BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it has at most ``BROADCAST_ROWS`` rows."""
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def skew_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Join ``rows`` to a materialized ``lookup`` that has one row per ``key`` and the key's row count in ``n_rows``.

    Hot keys use a broadcast join, so only rows with other keys are shuffled.
    """
    total_rows = lookup.agg(F.sum("n_rows")).first()[0] or 0
    is_hot = col("n_rows") > total_rows / MAX_HOT_KEYS
    hot_keys = broadcast(lookup.filter(is_hot))
    return rows.join(hot_keys, key).unionByName(
        rows.join(hot_keys, key, "left_anti").join(lookup.filter(~is_hot), key)
    )


def with_exclusive_prefix_sum(
    rows: DataFrame,
    name: str,
    value: Column,
    order: Sequence[str | Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name`` with the sum of ``value`` over preceding rows in the same group, sorted by ``order``.

    Rows are split into range partitions of similar size. Each is summed independently and offset by the
    totals of earlier partitions, so no group is forced through a single task. Null is a valid group key.
    """
    block_key = struct(*within, spark_partition_id().alias("range"))
    # Materialize because range boundaries are sampled and would change on recomputation.
    partitioned = snapshot(
        rows.repartitionByRange(*within, *order).withColumns(
            {"_block": block_key, "_amount": value}
        )
    )

    def sum_preceding(window: Window) -> Column:
        return coalesce(
            F.sum("_amount").over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    block_totals = partitioned.groupBy("_block").agg(F.sum("_amount").alias("_amount"))
    group_window = Window.partitionBy(col("_block").withField("range", lit(0))).orderBy(
        "_block.range"
    )
    with_offsets = partitioned.join(
        block_totals.select("_block", sum_preceding(group_window).alias("_start")),
        "_block",
    )
    prefix_sum = col("_start") + sum_preceding(
        Window.partitionBy("_block").orderBy(*order)
    )
    return with_offsets.withColumn(name, prefix_sum).drop("_block", "_amount", "_start")
