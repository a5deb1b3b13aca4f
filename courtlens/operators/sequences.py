"""Skew-resistant window functions that avoid sorting all rows of a key in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, max_by, min_by, struct

from courtlens.functions.text import ColumnOrName
from courtlens.functions.times import period
from courtlens.operators.frames import union_by_name

Outputs = Mapping[str, ColumnOrName]


def in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_column: str,
    block_size: int,
    *,
    previous: Outputs | None = None,
    following: Outputs | None = None,
    totals: Outputs | None = None,
) -> DataFrame:
    """Add lag (``previous``), lead (``following``) and running total (``totals``) columns within each key.

    Each mapping goes from an output column name to an expression that must never be null. ``order_column``
    must be numeric and unique within a key. Its values are bucketed into blocks of ``block_size``. One window
    runs within each block, and a second, over one summary row per block, carries values across block boundaries.
    """
    block_window = Window.partitionBy("_block").orderBy(order_column)
    cross_block_window = Window.partitionBy(
        *(col("_block")[key] for key in keys)
    ).orderBy("_block._number")
    summary_exprs = []
    carryover_exprs = []
    output_exprs = {}

    for outputs, boundary_agg, offset_fn in (
        (previous, max_by, lag),
        (following, min_by, lead),
    ):
        for name, value in (outputs or {}).items():
            summary_exprs.append(boundary_agg(value, order_column).alias(name))
            carryover_exprs.append(offset_fn(name).over(cross_block_window).alias(name))
            output_exprs[name] = coalesce(
                offset_fn(value).over(block_window), col(name)
            )
    for name, value in (totals or {}).items():
        summary_exprs.append(F.sum(value).alias(name))
        carryover_exprs.append(
            F.sum(name)
            .over(cross_block_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias(name)
        )
        block_running_total = F.sum(value).over(
            block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        output_exprs[name] = block_running_total + coalesce(col(name), lit(0))

    # Wrapping the keys in a struct makes the join null-safe.
    bucketed = df.withColumn(
        "_block", struct(*keys, period(order_column, block_size).alias("_number"))
    )
    carryover = (
        bucketed.groupBy("_block")
        .agg(*summary_exprs)
        .select("_block", *carryover_exprs)
    )
    return bucketed.join(carryover, "_block").withColumns(output_exprs).drop("_block")


def cumulative_sum_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    order_column: str,
    value_column: str,
    block_size: int,
) -> DataFrame:
    """For each distinct probe, sum ``value_column`` over its key's events at or before its ``order_column`` value.

    ``events`` has one row per key and ``order_column`` value, and is expected to be much larger than ``probes``.
    The two are unioned and sorted within each block. Each block's events are then aggregated to a single row
    before the totals are accumulated across blocks.
    """
    probe_rows = probes.select(
        *keys,
        order_column,
        struct(*probes.columns).alias("_probe"),
        lit(0).alias(value_column),
    )
    timeline = union_by_name(
        [probe_rows, events.select(*keys, order_column, value_column)]
    ).withColumn("_block", period(order_column, block_size))
    block_totals = (
        timeline.withColumn(
            "_in_block",
            F.sum(value_column).over(
                Window.partitionBy(*keys, "_block").orderBy(order_column)
            ),
        )
        .groupBy(*keys, "_block", "_probe")
        .agg(
            F.sum(value_column).alias(value_column),
            F.max("_in_block").alias("_in_block"),
        )
    )
    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    cumulative_sum = col("_in_block") + coalesce(
        F.sum(value_column).over(preceding_blocks_window), lit(0)
    )
    return (
        block_totals.withColumn(value_column, cumulative_sum)
        .filter(col("_probe").isNotNull())
        .select("_probe.*", value_column)
    )
