"""Latest-row and top-N selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def get_latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Nulls sort lowest and strings compare by code point. Using an aggregate instead of a window allows
    partial aggregation of hot keys before the shuffle, and supports streaming DataFrames.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*order_by, *extra_columns)).alias("_latest"))
        .select(*keys, "_latest.*")
    )


def get_top_n_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows for each key, numbered from 1 in ``rank_column``.

    When ``n`` is below ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default), each task keeps
    only ``n`` rows per key before the shuffle, so a hot key cannot overload a single partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)
