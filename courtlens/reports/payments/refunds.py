"""Refund rates for app payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, try_divide

from courtlens.functions.labels import fee_type
from courtlens.functions.money import amount, sum_amounts
from courtlens.functions.text import filled
from courtlens.operators.frames import parse_and_drop_nulls
from courtlens.records.payments import TRADE_KEY, read_payments
from courtlens.sources import Source


def payment_refund_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return gross paid and refunded amounts per court and fee type; the payment job only reports the net amount.

    Records and orders are deduplicated. ``over_refunded`` counts the trade numbers whose refunds exceed
    their payments.
    """
    records, orders = read_payments(spark, source)
    signed_amount = col("money")
    paid = col("paid")
    refunded = col("refunded")
    trades = (
        parse_and_drop_nulls(records.distinct(), money=amount("total_amount"))
        .groupBy(TRADE_KEY)
        .agg(
            F.sum(greatest(signed_amount, lit(0))).alias("paid"),
            F.sum(greatest(-signed_amount, lit(0))).alias("refunded"),
        )
    )
    distinct_orders = (
        orders.filter(filled("court_uuid"))
        .withColumn("payment_type", fee_type("payment_type"))
        .distinct()
    )
    totals = (
        trades.join(distinct_orders, TRADE_KEY)
        .groupBy("court_uuid", "payment_type")
        .agg(
            count("*").alias("trades"),
            count_if(refunded > 0).alias("refunded_trades"),
            count_if(refunded > paid).alias("over_refunded"),
            sum_amounts(paid).alias("paid_money"),
            sum_amounts(refunded).alias("refunded_money"),
        )
    )
    return totals.withColumn(
        "refund_share", try_divide(col("refunded_money").cast("double"), "paid_money")
    )
