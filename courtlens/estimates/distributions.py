"""Payment amount distributions and frequent licence plate values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode

from courtlens.functions.labels import fee_type
from courtlens.functions.money import amount
from courtlens.functions.text import filled
from courtlens.operators.frames import parse_and_drop_nulls
from courtlens.operators.percentiles import weighted_percentiles
from courtlens.records.payments import (
    aggregate_orders,
    join_records_to_orders,
    read_payments,
    aggregate_records,
)
from courtlens.sources import Source, read_table
from courtlens.storage import checkpoint

_YUAN_PER_BLOCK = 100


def approx_payment_quantiles(
    spark: SparkSession,
    source: Source,
    percents: Sequence[int] = (5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute payment amount percentiles per fee type.

    Each record is weighted by its order count, and Spark's quantile sketches do not support weights.
    An exact histogram of amounts is used instead, which stays small because prices repeat.
    """
    records_df, orders_df = read_payments(spark, source)
    prices_df = aggregate_records(
        parse_and_drop_nulls(records_df, price=amount("total_amount").cast("double")),
        "price",
    )
    fee_types_df = aggregate_orders(
        orders_df.withColumn("payment_type", fee_type("payment_type")), "payment_type"
    )
    histogram_df = checkpoint(
        join_records_to_orders(prices_df, fee_types_df)
        .groupBy("payment_type", "price")
        .agg(F.sum("payments").alias("payments"))
    )

    percentile_cols = {str(percent): percent for percent in percents}
    wide_df = weighted_percentiles(
        histogram_df,
        ["payment_type"],
        "price",
        "payments",
        percentile_cols,
        _YUAN_PER_BLOCK,
    )
    return wide_df.unpivot(
        ["payment_type", "payments"], list(percentile_cols), "pct", "approx_amount"
    ).select("payment_type", col("pct").cast("int"), "payments", "approx_amount")


def approx_frequent_plates(
    spark: SparkSession, source: Source, min_share: float = 0.001
) -> DataFrame:
    """Find plate values that occur in more than ``min_share`` of rows, likely placeholders or misreads.

    A frequent-items summary identifies candidates and a second pass counts only those, so the long
    tail of infrequent plates is never shuffled.
    """
    plates_df = (
        read_table(spark, source, "car_parking")
        .filter(filled("carnum"))
        .select("carnum")
    )
    freq_items_df = plates_df.freqItems(["carnum"], min_share)
    candidates_df = freq_items_df.select(explode("carnum_freqItems").alias("candidate"))
    # Safe to broadcast: there are at most 1 / min_share candidates, and Spark's minimum support is 1e-4.
    joined_df = plates_df.join(
        broadcast(candidates_df), col("carnum") == col("candidate"), "left"
    )
    counts_df = checkpoint(
        joined_df.groupBy("candidate").agg(count("*").alias("approx_rows"))
    )

    total_rows = counts_df.agg(F.sum("approx_rows")).scalar()
    is_frequent = col("carnum").isNotNull() & (
        col("approx_rows") > col("total_rows") * min_share
    )
    return counts_df.select(
        col("candidate").alias("carnum"), "approx_rows", total_rows.alias("total_rows")
    ).filter(is_frequent)
