"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, lit, struct, when

from courtlens.functions.times import period


def weighted_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    weight_column: str,
    percentiles: Mapping[str, int],
    block_size: int,
) -> DataFrame:
    """Return each group's total weight, its weighted ``mean`` and one column per entry in ``percentiles``.

    ``histogram`` has one row per group and value. A percentile is the smallest value whose cumulative weight
    reaches that percentage of the total. Values are bucketed into blocks of ``block_size``. The block totals
    identify which blocks contain a percentile, and only those few are sorted.
    """
    bucketed = histogram.withColumn(
        "_block", struct(*keys, period(value_column, block_size).alias("_number"))
    )
    block_totals = bucketed.groupBy("_block").agg(
        F.sum(weight_column).alias("_weight"),
        F.sum(col(value_column).cast("double") * col(weight_column)).alias("_mass"),
    )

    cross_block_window = Window.partitionBy(
        *(col("_block")[key] for key in keys)
    ).orderBy("_block._number")
    group_window = cross_block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets = block_totals.withColumns(
        {
            "_below": F.sum("_weight").over(cross_block_window) - col("_weight"),
            "_total": F.sum("_weight").over(group_window),
            "_mass": F.sum("_mass").over(group_window),
        }
    )
    weight_below = col("_below")
    total_weight = col("_total").cast("decimal(20,0)")
    percentile_blocks = block_offsets.filter(
        exists(
            lit(list(percentiles.values())),
            lambda percent: (total_weight * percent / 100).between(
                weight_below, weight_below + col("_weight")
            ),
        )
    )

    cumulative_weight = weight_below + F.sum(weight_column).over(
        Window.partitionBy("_block").orderBy(value_column)
    )
    return (
        bucketed.join(percentile_blocks, "_block")
        .withColumn("_reached", cumulative_weight)
        .groupBy(*keys)
        .agg(
            F.max("_total").alias(weight_column),
            F.max(col("_mass") / col("_total")).alias("mean"),
            *(
                F.min(
                    when(
                        col("_reached") >= total_weight * percent / 100,
                        col(value_column),
                    )
                ).alias(name)
                for name, percent in percentiles.items()
            ),
        )
    )
