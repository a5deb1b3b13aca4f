"""App payments: payment records joined to the orders they pay for."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from courtlens.functions.money import amount, multiplied
from courtlens.sources import Source, read_table

TRADE_KEY = "out_trade_no"


def read_payments(spark: SparkSession, source: Source) -> tuple[DataFrame, DataFrame]:
    """Read the payment record and payment order tables."""
    return read_table(spark, source, "payment_record"), read_table(
        spark, source, "payment_order"
    )


def aggregate_records(records: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Compute ``record_rows`` and total ``money``, grouped by trade number and ``group_keys``."""
    return records.groupBy(TRADE_KEY, *group_keys).agg(
        count("*").alias("record_rows"), F.sum(amount("total_amount")).alias("money")
    )


def aggregate_orders(orders: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Count ``order_rows``, grouped by trade number and ``group_keys``."""
    return orders.groupBy(TRADE_KEY, *group_keys).agg(count("*").alias("order_rows"))


def join_records_to_orders(records: DataFrame, orders: DataFrame) -> DataFrame:
    """Join aggregated records to aggregated orders, returning the ``payments`` count and total ``money``.

    Each record counts once per order with the same trade number. Multiplying the aggregates avoids a
    many-to-many join explosion, so cost stays linear even if a key repeats millions of times on both sides.
    """
    metrics = {
        "payments": col("record_rows") * col("order_rows"),
        "money": multiplied("money", "order_rows"),
    }
    return (
        records.join(orders, TRADE_KEY)
        .withColumns(metrics)
        .drop(TRADE_KEY, "record_rows", "order_rows")
    )


def pay_day() -> Column:
    """Return a payment record's date as ``day``."""
    return col("pay_time").cast("date").alias("day")
