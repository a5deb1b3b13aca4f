"""Reconciliation of the nightly payment and card totals against the source data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from courtlens.functions.money import amount, round_to_cents, sum_amounts
from courtlens.functions.times import DAY, period, to_moment
from courtlens.operators.frames import parse_and_drop_nulls, union_by_name
from courtlens.operators.latest import get_latest_rows
from courtlens.records.acceptance import is_valid_row
from courtlens.records.payments import TRADE_KEY, read_payments
from courtlens.sources import Source, read_table
from courtlens.storage import checkpoint


def payment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return trade numbers without exactly one record and one order, with their recorded and reported amounts."""
    records, orders = read_payments(spark, source)
    combined = union_by_name(
        [
            records.select(
                TRADE_KEY,
                lit(True).alias("is_record"),
                amount("total_amount").alias("money"),
            ),
            orders.select(TRADE_KEY, lit(False).alias("is_record")),
        ]
    )
    trades = (
        combined.filter(col(TRADE_KEY).isNotNull())
        .groupBy(TRADE_KEY)
        .agg(
            count_if("is_record").alias("record_rows"),
            count_if(~col("is_record")).alias("order_rows"),
            sum_amounts("money").alias("recorded_money"),
        )
    )
    record_rows = col("record_rows")
    order_rows = col("order_rows")
    finding = (
        when(record_rows == 0, "unpaid")
        .when(order_rows == 0, "no_order")
        .when(order_rows > 1, "multiplied")
        .otherwise("several_payments")
    )
    return trades.filter((record_rows != 1) | (order_rows != 1)).select(
        TRADE_KEY,
        finding.alias("finding"),
        record_rows,
        order_rows,
        "recorded_money",
        round_to_cents(col("recorded_money") * order_rows).alias("reported_money"),
    )


def ic_card_daily_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Compare full-load, nightly and current card counts per type, status and court.

    ``full_count`` is the count from a full load, ``daily_sum`` is the sum of the nightly load counts, and
    ``current_count`` is the number of cards whose latest state is in the group.
    """
    group_keys = ["cardtype", "cardstatustext", "courtid"]
    cards = read_table(spark, source, "ic_card").filter(is_valid_row("ic_card"))
    card_states = checkpoint(
        parse_and_drop_nulls(cards, moment=to_moment("updatetime"))
        .groupBy("rowkey", *group_keys)
        .agg(
            count_distinct(period("moment", DAY)).alias("days"),
            F.max("moment").alias("moment"),
        )
    )
    reported_counts = card_states.groupBy(*group_keys).agg(
        count("*").alias("full_count"), F.sum("days").alias("daily_sum")
    )
    latest_states = get_latest_rows(
        card_states, ["rowkey"], ["moment", "cardstatustext", "cardtype", "courtid"]
    )
    current_counts = latest_states.groupBy(*group_keys).agg(
        count("*").alias("current_count")
    )
    return reported_counts.join(current_counts, group_keys, "left").fillna(
        0, "current_count"
    )
